"""DuckDB reference queries for :mod:`gatehouse.queries.market`."""

from gatehouse.queries import common_sql as sql

_SALES = f"""{sql.RECORDS},
sales AS (
    SELECT * REPLACE ({sql.NORMALIZED_TEXT}), year(month)::INT AS sale_year, resale_price / floor_area_sqm AS unit_price
    FROM (SELECT * FROM records
          WHERE {sql.is_listed("town")} AND {sql.is_listed("flat_type")} AND {sql.IN_PERIOD}
            AND resale_price > 10000 AND floor_area_sqm BETWEEN 20 AND 400))"""

PLAUSIBLE_SALES = f"WITH {_SALES} SELECT * FROM sales"

PRICE_ROLLUP = f"""
WITH {_SALES}
SELECT sale_year, town, flat_type, count(*) AS sale_count, avg(resale_price) AS mean_price,
       median(resale_price) AS median_price, sum(resale_price) / sum(floor_area_sqm) AS price_per_sqm
FROM sales GROUP BY CUBE (sale_year, town, flat_type) HAVING count(*) > 0
"""

TOWN_PRICE_TREND = f"""
WITH {_SALES},
months AS (SELECT town, month, count(*) AS sale_count, median(unit_price) AS median_unit_price FROM sales GROUP BY ALL)
SELECT now.*,
       (SELECT avg(unit_price) FROM sales
        WHERE sales.town = now.town AND sales.month BETWEEN now.month - INTERVAL 2 MONTH AND now.month
       ) AS trailing_unit_price,
       now.median_unit_price / before.median_unit_price AS year_ratio
FROM months now LEFT JOIN months before ON before.town = now.town AND before.month = now.month - INTERVAL 12 MONTH
"""

PRICE_BY_REMAINING_LEASE = f"""
WITH {_SALES},
compared AS (
    SELECT *, ({sql.LEASE_DAYS} // 365 // 10 * 10)::INT AS lease_band,
           unit_price / avg(unit_price) OVER (PARTITION BY town, flat_type, sale_year) AS relative_price
    FROM sales)
SELECT flat_type, lease_band, count(*) AS sale_count, avg(unit_price) AS mean_unit_price,
       avg(relative_price) AS mean_relative_price
FROM compared GROUP BY ALL
"""

TOP_PRICED_SALES = f"""
WITH {_SALES},
once AS (
    SELECT * FROM sales QUALIFY row_number() OVER (PARTITION BY {sql.BUSINESS_KEY} ORDER BY resale_price DESC, record_id) = 1)
SELECT town, flat_type,
       (row_number() OVER (PARTITION BY town, flat_type ORDER BY resale_price DESC, record_id))::INT AS place,
       record_id, month, resale_price
FROM once QUALIFY place <= 10
"""

COMPARABLE_SALES = f"""
WITH {_SALES}
SELECT sale.record_id, count(other.record_id) AS comparable_count,
       sale.floor_area_sqm * avg(other.unit_price) AS estimated_price,
       sale.resale_price / estimated_price AS price_ratio
FROM sales sale LEFT JOIN sales other
  ON other.town = sale.town AND other.flat_type = sale.flat_type AND other.street_name = sale.street_name
 AND date_diff('month', other.month, sale.month) BETWEEN 1 AND 6
 AND abs(floor(other.floor_area_sqm) - floor(sale.floor_area_sqm)) <= 10
GROUP BY sale.record_id, sale.floor_area_sqm, sale.resale_price
"""

_FLAT = "town, street_name, block, flat_type, storey_range, floor_area_sqm"

FLAT_SALES = f"""
WITH {sql.NORMALIZED_RECORDS}
SELECT * FROM tidy
WHERE {sql.IN_PERIOD} AND resale_price > 10000 AND {" AND ".join(f"{name} IS NOT NULL" for name in _FLAT.split(", "))}
QUALIFY row_number() OVER (PARTITION BY {_FLAT}, month ORDER BY resale_price DESC, record_id) = 1
"""

REPEAT_SALE_PAIRS = f"""
SELECT record_id, lag(record_id) OVER flat AS previous_record_id,
       date_diff('month', lag(month) OVER flat, month)::INT AS months_apart,
       resale_price / lag(resale_price) OVER flat AS price_ratio
FROM ({FLAT_SALES}) WINDOW flat AS (PARTITION BY {_FLAT} ORDER BY month) QUALIFY previous_record_id IS NOT NULL
"""
