"""DuckDB SQL equivalents of the exact, non-iterative queries in :mod:`gatehouse.queries.quality`."""

from gatehouse.queries import common_sql as sql

_PRICED = f"""{sql.NORMALIZED_RECORDS},
priced AS (SELECT * FROM tidy WHERE resale_price > 10000 AND flat_type IS NOT NULL AND town IS NOT NULL)"""


def _column_profile_sql(name: str) -> str:
    if name in sql.TEXT_COLUMNS:
        data_type, numeric_expr = "string", "NULL::DOUBLE"
        first_values_expr = (
            f"list_sort(list(DISTINCT {name}) FILTER ({name} IS NOT NULL))[:20]"
        )
        distinct_exprs = f"count(DISTINCT {name}), coalesce({first_values_expr}, [])"
    else:
        data_type, numeric_expr = (
            ("date", "(month - DATE '1970-01-01')::DOUBLE")
            if name == "month"
            else ("double", name)
        )
        distinct_exprs = "NULL::BIGINT, NULL::VARCHAR[]"
    return f"""
    SELECT '{name}', '{data_type}', count(*),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT {sql.SALE_COLUMNS} FROM records)),
           count(*) - count({name}), {distinct_exprs}, avg({numeric_expr}), {"NULL" if name == "month" else f"stddev_samp({numeric_expr})"},
           min({numeric_expr}), quantile_cont({numeric_expr}, 0.25), quantile_cont({numeric_expr}, 0.5), quantile_cont({numeric_expr}, 0.75),
           max({numeric_expr})
    FROM records"""


PROFILE_REPORT = f"""
WITH {sql.RECORDS}
SELECT * FROM ({" UNION ALL ".join(map(_column_profile_sql, sql.SALE_COLUMNS.split(", ")))})
    AS profile(column_name, data_type, row_count, duplicate_rows, null_count, distinct_count, first_values,
               mean, std, minimum, q1, median, q3, maximum)
"""

INGEST_SOURCE_COUNTS = f"""
WITH {sql.EXTRACTS},
classed AS (
    SELECT source, month, CASE WHEN month_text IS NULL THEN 'missing' WHEN month IS NULL THEN 'malformed'
                               WHEN source = 'extract_2000' AND month < DATE '2012-01-01' THEN 'cut'
                               WHEN {sql.IN_PERIOD} THEN 'kept' ELSE 'outside' END AS fate
    FROM (SELECT source, month AS month_text, {sql.parse_month("month")} AS month FROM extracts))
SELECT source, count(fate) AS rows_read, count(*) FILTER (fate = 'missing') AS missing_month,
       count(*) FILTER (fate = 'malformed') AS malformed_month, count(*) FILTER (fate = 'cut') AS cut_off,
       count(*) FILTER (fate = 'outside') AS out_of_period, count(*) FILTER (fate = 'kept') AS kept,
       min(month) FILTER (fate = 'kept') AS first_month, max(month) FILTER (fate = 'kept') AS last_month
FROM (VALUES ('extract_2000'), ('extract_2012'), ('extract_2015'), ('extract_2017')) AS sources(source)
LEFT JOIN classed USING (source) GROUP BY source
"""

EXTRACT_OVERLAP = f"""
WITH {sql.EXTRACTS},
sales AS (
    SELECT * REPLACE ({sql.parse_month("month")} AS month, {sql.NORMALIZED_TEXT}, {sql.map_columns(sql.number, sql.NUMERIC_COLUMNS)})
    FROM extracts)
SELECT {sql.BUSINESS_KEY}, list_sort(list(DISTINCT source)) AS sources, count(*) AS row_count,
       min(resale_price) AS lowest_price, max(resale_price) AS highest_price
FROM sales WHERE month IS NOT NULL GROUP BY {sql.BUSINESS_KEY} HAVING count(DISTINCT source) > 1
"""

REPORTED_LEASE_CHECK = f"""
WITH {sql.EXTRACTS},
terms AS (
    SELECT source, regexp_extract({sql.trim("remaining_lease")}, '^[0-9]+') AS digits, {sql.parse_month("month")} AS month,
           {sql.map_columns(sql.number, ["lease_commence_date"])}
    FROM extracts WHERE source IN ('extract_2015', 'extract_2017'))
SELECT source,
       (CASE WHEN length(digits) BETWEEN 1 AND 4 THEN digits::INT END - {sql.LEASE_DAYS} // 365)::INT AS gap_years,
       count(*) AS row_count
FROM terms GROUP BY 1, 2
"""

_RULES = sql.FIELD_RULES | {
    "invalid_price": "coalesce(resale_price > 0, false)",
    "invalid_area": "coalesce(floor_area_sqm BETWEEN 20 AND 400, false)",
}
_RULE_TESTS = " UNION ALL ".join(
    f"SELECT record_id, received_at, '{name}' AS rule_name, NOT {rule} AS broken FROM records"
    for name, rule in _RULES.items()
)

RULE_FAILURE_SCORECARD = f"""
WITH {sql.RECORDS},
tested AS (SELECT *, count(*) FILTER (broken) OVER (PARTITION BY record_id) AS breaches FROM ({_RULE_TESTS}))
SELECT date_trunc('month', received_at)::DATE AS received_month, rule_name, count(*) AS records,
       count(*) FILTER (broken) AS failures, count(*) FILTER (broken AND breaches = 1) AS sole_failures,
       count(*) FILTER (broken) / count(*) AS failure_rate
FROM tested GROUP BY 1, 2
"""

_UNLISTED = " UNION ALL ".join(
    f"SELECT '{field}' AS field_name, {field} AS raw_value FROM resale_records WHERE NOT {sql.is_listed(field)}"
    for field in ("town", "flat_type", "flat_model")
)

# DuckDB computes edit distance in bytes, so first replace each non-ASCII character with a placeholder no code list uses.
INVALID_VALUE_SUGGESTIONS = f"""
WITH refused AS (SELECT *, count(*) AS occurrences FROM ({_UNLISTED}) WHERE raw_value IS NOT NULL GROUP BY ALL),
near AS (
    SELECT field_name, raw_value, allowed_value AS suggestion,
           levenshtein(regexp_replace({sql.tidy("raw_value")}, '[^[:ascii:]]', '~', 'g'),
                       allowed_value)::INT AS distance
    FROM refused JOIN allowed_values USING (field_name) WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY field_name, raw_value ORDER BY distance, suggestion) = 1)
SELECT * FROM refused LEFT JOIN near USING (field_name, raw_value)
"""

BLOCK_LEASE_CONFLICTS = f"""
WITH {sql.NORMALIZED_RECORDS},
usual AS (
    SELECT town, street_name, block, lease_commence_date AS usual_year, count(*) AS agreeing_records,
           (sum(count(*)) OVER (PARTITION BY town, street_name, block))::BIGINT AS known_records
    FROM tidy WHERE lease_commence_date IS NOT NULL GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY town, street_name, block ORDER BY count(*) DESC, usual_year) = 1)
SELECT record_id, lease_commence_date, usual_year, agreeing_records, known_records
FROM tidy JOIN usual USING (town, street_name, block) WHERE lease_commence_date IS DISTINCT FROM usual_year
"""

MONTH_COVERAGE_RUNS = """
WITH calendar AS (
    SELECT DISTINCT t.allowed_value AS town, f.allowed_value AS flat_type, day::DATE AS month
    FROM allowed_values t, allowed_values f,
         generate_series(DATE '2012-01-01', DATE '2016-12-01', INTERVAL 1 MONTH) AS days(day)
    WHERE t.field_name = 'town' AND f.field_name = 'flat_type'),
sold AS (SELECT record_id, upper(town) AS town, upper(flat_type) AS flat_type, month FROM resale_records),
months AS (
    SELECT town, flat_type, month, count(record_id) AS n
    FROM calendar LEFT JOIN sold USING (town, flat_type, month) GROUP BY ALL),
marked AS (
    SELECT *, (n > 0) IS DISTINCT FROM lag(n > 0) OVER (PARTITION BY town, flat_type ORDER BY month) AS starts
    FROM months),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY town, flat_type ORDER BY month) AS run FROM marked)
SELECT town, flat_type, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS month_count,
       sum(n)::BIGINT AS records
FROM runs GROUP BY town, flat_type, run
"""

_TEXT_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name} AS value, year(month) AS sold FROM tidy"
    for name in sql.TEXT_COLUMNS
)

YEARLY_MIX_DRIFT = f"""
WITH {sql.NORMALIZED_RECORDS},
grid AS (SELECT * FROM unnest({list(sql.TEXT_COLUMNS)}) AS c(column_name), generate_series(2013, 2016) AS y(sale_year)),
counts AS (
    SELECT column_name, sale_year, value, count(*) FILTER (sold = sale_year) AS now,
           count(*) FILTER (sold = sale_year - 1) AS before
    FROM grid LEFT JOIN ({_TEXT_VALUES}) USING (column_name) GROUP BY 1, 2, 3),
shifts AS (
    SELECT *, now / nullif(sum(now) OVER whole, 0) - before / nullif(sum(before) OVER whole, 0) AS shift
    FROM counts WINDOW whole AS (PARTITION BY column_name, sale_year))
SELECT column_name, sale_year::INT AS sale_year, count(*) FILTER (now > 0 AND before = 0) AS new_values,
       count(*) FILTER (now = 0 AND before > 0) AS lost_values, sum(abs(shift)) / 2 AS drift
FROM shifts GROUP BY 1, 2
"""

ROBUST_PRICE_OUTLIERS = f"""
WITH {_PRICED},
centred AS (SELECT *, median(resale_price) OVER (PARTITION BY flat_type, town) AS median_price FROM priced),
spread AS (SELECT *, median(abs(resale_price - median_price)) OVER (PARTITION BY flat_type, town) AS mad FROM centred)
SELECT record_id, resale_price, median_price, mad, (resale_price - median_price) / (1.4826 * nullif(mad, 0)) AS robust_z
FROM spread WHERE abs(robust_z) > 3
"""

ANOMALY_THRESHOLD_SWEEP = f"""
WITH {_PRICED},
groupings(grouping_name, width) AS (VALUES ('type_town', 0), ('type_town_year', 4), ('type_town_month', 7)),
scored AS (
    SELECT grouping_name, record_id,
           (resale_price - avg(resale_price) OVER peers) / nullif(stddev_samp(resale_price) OVER peers, 0) AS z
    FROM priced, groupings WHERE month IS NOT NULL
    WINDOW peers AS (PARTITION BY grouping_name, flat_type, town, left(strftime(month, '%Y-%m'), width)))
SELECT grouping_name, threshold, count(record_id) AS records, count(*) FILTER (round(z, 11) < -threshold) AS too_low,
       count(*) FILTER (round(z, 11) > threshold) AS too_high, count(record_id) - count(z) AS untested
FROM (SELECT * FROM groupings, unnest([2, 2.5, 3, 3.5, 4]::DOUBLE[]) AS t(threshold))
LEFT JOIN scored USING (grouping_name)
GROUP BY 1, 2
"""

IDENTIFIER_COLLISIONS = f"""
WITH {sql.IDENTIFIED}
SELECT resale_identifier, count(*) AS records, count(DISTINCT ({sql.BUSINESS_KEY})) AS distinct_sales,
       count(DISTINCT year(month)) AS distinct_years, count(DISTINCT town) AS distinct_towns,
       count(DISTINCT (town, street_name, block)) AS distinct_buildings
FROM (SELECT * REPLACE ({sql.NORMALIZED_TEXT}) FROM identified)
WHERE resale_identifier IS NOT NULL GROUP BY 1 HAVING distinct_sales > 1
"""

HASH_EXPOSURE_AUDIT = f"""
WITH {sql.IDENTIFIED}
SELECT sha256(resale_identifier) AS resale_identifier_hashed, count(*) AS records,
       CASE WHEN regexp_full_match(resale_identifier, 'S[0-9]{{3}}[1-9][0-9](0[1-9]|1[0-2]).')
             AND resale_identifier[9] IN (SELECT allowed_value[1] FROM allowed_values WHERE field_name = 'town')
            THEN resale_identifier END AS recovered_identifier
FROM identified WHERE resale_identifier IS NOT NULL GROUP BY resale_identifier
"""


def _outcomes_sql(among: str) -> str:
    return f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY {sql.BUSINESS_KEY} ORDER BY resale_price DESC, record_id) AS place
        FROM (SELECT * REPLACE ({sql.NORMALIZED_TEXT}) FROM validated
              WHERE fail_reason IS NULL AND {sql.IN_RANGE} AND {among}))
    SELECT record_id, if({sql.ANOMALOUS}, 'anomalous', 'cleaned') AS outcome FROM ranked WHERE place = 1
    UNION ALL SELECT record_id, 'duplicate' FROM ranked WHERE place > 1"""


GATE_OUTCOME_CHANGES = f"""
WITH {sql.VALIDATED}, before AS ({_outcomes_sql(sql.RECEIVED_EARLY)}), after AS ({_outcomes_sql("true")})
SELECT record_id, before.outcome AS old_outcome, after.outcome AS new_outcome
FROM before JOIN after USING (record_id) WHERE old_outcome <> new_outcome
"""


def _identified_sql(among: str) -> str:
    """Build SQL that assigns identifiers to cleaned records and ranks them by descending price per identifier."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY identifier ORDER BY resale_price DESC, record_id) AS place
    FROM (SELECT record_id, resale_price, {sql.IDENTIFIER} AS identifier
          FROM (SELECT * REPLACE ({sql.NORMALIZED_TEXT}) FROM records) JOIN ({_outcomes_sql(among)}) USING (record_id)
          WHERE outcome = 'cleaned')"""


RECORD_FATES = f"""
WITH {sql.VALIDATED},
fates AS (
    SELECT record_id, CASE WHEN place = 1 THEN sha256(identifier) END AS hashed,
           CASE WHEN fail_reason IS NOT NULL THEN ['failed_validation', fail_reason]
                WHEN outcome IS NULL THEN ['failed_cleaning', 'additional_cleaning_failed']
                WHEN outcome = 'duplicate' THEN ['failed_duplicates', 'duplicate_key_lower_price']
                WHEN outcome = 'anomalous' THEN ['failed_anomalies', 'anomalous_price']
                WHEN place > 1 THEN ['failed_transform_duplicates', 'transform_duplicate_identifier']
                ELSE ['hashed', NULL] END AS fate
    FROM validated LEFT JOIN ({_outcomes_sql("true")}) USING (record_id)
    LEFT JOIN ({_identified_sql("true")}) USING (record_id))
SELECT record_id, fate[1] AS dataset, fate[2] AS fail_reason, hashed AS resale_identifier_hashed FROM fates
"""

PUBLISHED_HASH_CHANGES = f"""
WITH {sql.VALIDATED},
before AS (SELECT identifier, record_id AS old_record_id FROM ({_identified_sql(sql.RECEIVED_EARLY)}) WHERE place = 1),
after AS (SELECT identifier, record_id AS new_record_id FROM ({_identified_sql("true")}) WHERE place = 1)
SELECT sha256(identifier) AS resale_identifier_hashed, old_record_id, new_record_id,
       CASE WHEN old_record_id IS NULL THEN 'added' WHEN new_record_id IS NULL THEN 'withdrawn'
            ELSE 'reassigned' END AS change
FROM before FULL JOIN after USING (identifier) WHERE old_record_id IS DISTINCT FROM new_record_id
"""

SCALE_ERROR_CORRECTIONS = f"""
WITH {sql.NORMALIZED_RECORDS},
stated AS (
    SELECT record_id, flat_type, town, if(floor_area_sqm > 0, floor_area_sqm, NULL) AS area,
           if(resale_price > 0 AND abs(resale_price - 10000) > 1, resale_price, NULL) AS price
    FROM tidy WHERE flat_type IS NOT NULL AND town IS NOT NULL),
quartiles AS (
    SELECT *, count(*) OVER peers AS peer_count, quantile_cont(ln(area), [0.25, 0.5, 0.75]) OVER peers AS a,
           quantile_cont(ln(price) - ln(area), [0.25, 0.5, 0.75]) OVER peers AS u
    FROM stated WINDOW peers AS (PARTITION BY flat_type, town)),
judged AS (
    SELECT *, greatest(4 * least(a[2] - a[1], a[3] - a[2]), 0.1) AS area_tolerance,
           greatest(4 * least(u[2] - u[1], u[3] - u[2]), 0.1) AS price_tolerance,
           abs(ln(area) - ln(10.764) - a[2]) <= area_tolerance AND area_tolerance < ln(10) / 2 AS in_feet,
           u[2] + CASE WHEN in_feet THEN ln(area / 10.764)
                       WHEN abs(ln(area) - a[2]) <= ln(2) THEN ln(area) ELSE a[2] END AS log_expected
    FROM quartiles)
SELECT record_id, 'floor_area_sqm' AS field_name, area AS stated_value, area / 10.764 AS proposed_value,
       exp(a[2]) AS expected_value, peer_count
FROM judged WHERE in_feet
UNION ALL
SELECT record_id, 'resale_price', price, price / factor, exp(log_expected), peer_count
FROM judged, (SELECT unnest([0.001, 0.01, 0.1, 10, 100, 1000]::DOUBLE[]) AS factor)
WHERE abs(ln(price) - ln(factor) - log_expected) <= price_tolerance AND price_tolerance < ln(10) / 2
"""
