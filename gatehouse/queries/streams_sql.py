"""DuckDB SQL batch equivalents of the streaming queries in :mod:`gatehouse.queries.streams`."""

from gatehouse.queries import common_sql as sql
from gatehouse.queries.runs_sql import FULL_RUN_CLEANED_LAYER

STREAM_GATES = f"""
WITH {sql.VALIDATED}
SELECT record_id, {sql.SALE_COLUMNS}, NULL::VARCHAR AS remaining_lease, fail_reason FROM validated WHERE fail_reason IS NOT NULL
UNION ALL
SELECT record_id, {sql.SALE_COLUMNS}, CASE WHEN {sql.IN_RANGE} THEN {sql.LEASE_TEXT} END,
       CASE WHEN NOT {sql.IN_RANGE} THEN 'additional_cleaning_failed' END
FROM (SELECT * REPLACE ({sql.NORMALIZED_TEXT}) FROM validated WHERE fail_reason IS NULL)
"""

STREAM_HIGHEST_PRICE = f"""
WITH {sql.RECORDS}
SELECT record_id, {sql.SALE_COLUMNS}, count(*) OVER (PARTITION BY {sql.BUSINESS_KEY}) - 1 AS superseded FROM records
QUALIFY row_number() OVER (PARTITION BY {sql.BUSINESS_KEY} ORDER BY resale_price DESC NULLS LAST, record_id) = 1
"""

STREAM_MONTHLY_AVERAGE = f"""
WITH {sql.NORMALIZED_RECORDS}
SELECT month, town, flat_type, count(*) AS sale_count, avg(resale_price) AS avg_price,
       count(*) FILTER (received_at >= month + INTERVAL 2 MONTH) AS late_count,
       avg(resale_price) FILTER (received_at < month + INTERVAL 2 MONTH) AS on_time_avg_price
FROM tidy WHERE resale_price > 10000 AND month IS NOT NULL AND town IS NOT NULL AND flat_type IS NOT NULL
GROUP BY 1, 2, 3
"""

STREAM_REJECT_RATE = f"""
WITH {sql.VALIDATED}
SELECT received_at::DATE - days::INT AS window_start, count(*) AS records, count(fail_reason) AS rejected,
       count(fail_reason) / count(*) AS reject_rate
FROM validated, range(7) AS earlier(days) GROUP BY 1
"""

STREAM_PRICE_ALERTS = f"""
WITH {sql.NORMALIZED_RECORDS},
baseline AS (
    SELECT flat_type, town, avg(resale_price) AS baseline_mean, nullif(stddev_samp(resale_price), 0) AS deviation
    FROM ({FULL_RUN_CLEANED_LAYER}) GROUP BY ALL)
SELECT record_id,
       CASE WHEN resale_price <= 10000 THEN 'floor'
            WHEN resale_price < baseline_mean - 3 * deviation THEN 'low'
            WHEN resale_price > baseline_mean + 3 * deviation THEN 'high' END AS alert,
       resale_price, baseline_mean
FROM tidy LEFT JOIN baseline USING (flat_type, town) WHERE alert IS NOT NULL
"""
