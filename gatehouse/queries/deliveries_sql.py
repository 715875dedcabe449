"""DuckDB reference queries for :mod:`gatehouse.queries.deliveries`, computing each table as a full refresh."""

from gatehouse.queries import common_sql as sql

MERGE_HIGHEST_PRICE = f"""
WITH {sql.NORMALIZED_RECORDS}
SELECT record_id, {sql.SALE_COLUMNS}, count(*) OVER (PARTITION BY {sql.BUSINESS_KEY}) AS records_seen FROM tidy
QUALIFY row_number() OVER (PARTITION BY {sql.BUSINESS_KEY} ORDER BY resale_price DESC NULLS LAST, record_id) = 1
"""

RETRACT_DELIVERY = f"""
WITH {sql.NORMALIZED_RECORDS},
marked AS (SELECT *, year(received_at) <> 2015 AS stays FROM tidy)
SELECT first(record_id ORDER BY resale_price DESC NULLS LAST, record_id) AS old_record_id,
       max(resale_price) AS old_price,
       first(record_id ORDER BY resale_price DESC NULLS LAST, record_id) FILTER (stays) AS new_record_id,
       max(resale_price) FILTER (stays) AS new_price, count(*) FILTER (stays) AS records_seen,
       CASE WHEN records_seen = 0 THEN 'removed' WHEN new_record_id = old_record_id THEN 'kept' ELSE 'reinstated' END
           AS change
FROM marked GROUP BY {sql.BUSINESS_KEY} HAVING NOT bool_and(stays)
"""

WINNING_PRICE_HISTORY = f"""
WITH {sql.NORMALIZED_RECORDS},
highs AS (
    SELECT * FROM tidy WHERE resale_price IS NOT NULL
    QUALIFY coalesce(resale_price > max(resale_price) OVER (
        PARTITION BY {sql.BUSINESS_KEY} ORDER BY received_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT record_id, first_value(record_id) OVER arrivals AS first_record_id,
       (row_number() OVER arrivals)::INT AS version_no,
       resale_price, received_at AS valid_from, lead(received_at) OVER arrivals AS valid_to
FROM highs WINDOW arrivals AS (PARTITION BY {sql.BUSINESS_KEY} ORDER BY received_at, record_id)
"""

REBUILD_TOUCHED_MONTHS = f"""
WITH {sql.IDENTIFIED},
before AS (SELECT record_id, {sql.IDENTIFIER} AS old_identifier FROM records WHERE {sql.RECEIVED_EARLY})
SELECT month, count(*) FILTER ({sql.RECEIVED_EARLY}) AS rows_before, count(*) AS rows_after, bool_or(NOT {sql.RECEIVED_EARLY}) AS rebuilt,
       count(*) FILTER ({sql.RECEIVED_EARLY} AND old_identifier IS DISTINCT FROM resale_identifier) AS changed_identifiers
FROM identified LEFT JOIN before USING (record_id) WHERE month IS NOT NULL GROUP BY month
"""

QUARANTINE_REPLAY = f"""
WITH {sql.VALIDATED},
tidy AS (SELECT * REPLACE ({sql.NORMALIZED_TEXT}) FROM validated WHERE fail_reason IS NOT NULL),
repaired AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(storey_range, '[0-9][0-9]?( TO |-)[0-9][0-9]?')
             THEN lpad(regexp_extract(storey_range, '^[0-9]+'), 2, '0') || ' TO '
                  || lpad(regexp_extract(storey_range, '[0-9]+$'), 2, '0')
             ELSE storey_range END AS storey_range)
    FROM tidy)
SELECT record_id, town, flat_type, flat_model, storey_range, fail_reason AS old_reason,
       {sql.VALIDATION_REASON} AS new_reason
FROM repaired
"""
