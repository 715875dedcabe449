"""DuckDB reference queries for :mod:`gatehouse.queries.files`. Uploads are tested against a CSV parser instead."""

from gatehouse.queries import common_sql as sql

CSV_LAYER_ROUND_TRIP = f"""
WITH {sql.RECORDS} SELECT * EXCLUDE (received_at) REPLACE ({sql.map_columns(sql.unmarked, sql.TEXT_COLUMNS)}) FROM records
"""

SORTED_EXPORT = """
SELECT record_id, row_number() OVER (ORDER BY month, town, block, record_id) AS row_position, month, town, block
FROM resale_records
"""

SORT_BY_PRICE = f"""
WITH {sql.RECORDS}
SELECT record_id, resale_price, row_number() OVER (ORDER BY resale_price DESC NULLS LAST, record_id) AS price_rank
FROM records
"""

LAYER_HEAD_TAIL = f"""
WITH {sql.RECORDS},
numbered AS (
    SELECT record_id, {sql.SALE_COLUMNS}, count(*) OVER () AS total_rows, min(month) OVER () AS first_month,
           max(month) OVER () AS last_month, row_number() OVER (ORDER BY month, town, block, record_id) AS n
    FROM records)
SELECT 'head' AS side, n::INT AS place, * EXCLUDE (n) FROM numbered WHERE n <= 5
UNION ALL
SELECT 'tail', (n - greatest(total_rows - 5, 0))::INT, * EXCLUDE (n) FROM numbered WHERE n > total_rows - 5
"""
