"""DuckDB reference queries for :mod:`gatehouse.queries.gates`."""

from gatehouse.queries import common_sql as sql

VALIDATION_GATE = f"""
WITH {sql.VALIDATED}
SELECT record_id, month, town, flat_type, flat_model, storey_range, fail_reason FROM validated
"""

CLEANING_GATE = f"""
WITH {sql.EXTRACTS},
tidy AS (
    SELECT * REPLACE ({sql.map_columns(sql.tidy, [*sql.TEXT_COLUMNS, "month", "lease_commence_date"])},
                      {sql.map_columns(sql.number, ["floor_area_sqm", "resale_price"])})
    FROM extracts WHERE source = 'extract_2012')
SELECT {sql.SALE_COLUMNS}, CASE WHEN NOT {sql.IN_RANGE} THEN 'additional_cleaning_failed' END AS fail_reason FROM tidy
"""

LEASE_AT_SALE = f"WITH {sql.RECORDS} SELECT record_id, {sql.LEASE} FROM records"

BUSINESS_KEY_DEDUP = f"""
WITH {sql.RECORDS}
SELECT record_id, resale_price,
       CASE WHEN row_number() OVER (PARTITION BY {sql.BUSINESS_KEY} ORDER BY resale_price DESC NULLS LAST, record_id) > 1
            THEN 'duplicate_key_lower_price' END AS fail_reason
FROM records
"""

PRICE_ANOMALY_GATE = f"""
WITH {sql.RECORDS}
SELECT record_id, resale_price, CASE WHEN {sql.ANOMALOUS} THEN 'anomalous_price' END AS fail_reason FROM records
"""

GROUP_PRICE_STATS = f"""
WITH {sql.RECORDS}
SELECT flat_type, town, count(resale_price) AS price_count, avg(resale_price) AS price_mean,
       stddev_samp(resale_price) AS price_std
FROM records WHERE flat_type IS NOT NULL AND town IS NOT NULL GROUP BY ALL
"""

PRICE_ZSCORE = f"""
WITH {sql.RECORDS}
SELECT record_id, resale_price, price_mean, price_std,
       (resale_price - price_mean) / nullif(price_std, 0) AS price_zscore
FROM records LEFT JOIN ({GROUP_PRICE_STATS}) USING (flat_type, town)
"""

MONTHLY_AVERAGE_PRICE = f"""
WITH {sql.RECORDS}
SELECT strftime(month, '%Y-%m') AS year_month, town, flat_type, count(resale_price) AS price_count,
       avg(resale_price) AS avg_price, {sql.price_code()} AS price_code
FROM records WHERE month IS NOT NULL AND town IS NOT NULL AND flat_type IS NOT NULL GROUP BY 1, 2, 3
"""

RESALE_IDENTIFIERS = f"""
WITH {sql.IDENTIFIED}
SELECT record_id, resale_identifier, sha256(resale_identifier) AS resale_identifier_hashed FROM identified
"""

IDENTIFIER_DEDUP = f"""
WITH {sql.IDENTIFIED}
SELECT record_id, resale_identifier, resale_price,
       CASE WHEN row_number() OVER (PARTITION BY resale_identifier ORDER BY resale_price DESC NULLS LAST, record_id) > 1
            THEN 'transform_duplicate_identifier' END AS fail_reason
FROM identified
"""
