"""DuckDB SQL equivalents of the queries in :mod:`gatehouse.queries.runs`."""

from gatehouse.queries import common_sql as sql

_CLEANED = f"{sql.SALE_COLUMNS}, lease_end_year, remaining_lease"
_ALL_TEXT = [*sql.TEXT_COLUMNS, "remaining_lease"]

_INGEST = f"""{sql.EXTRACTS},
combined AS (
    SELECT * FROM (SELECT * EXCLUDE (source) REPLACE ({sql.parse_month("month")} AS month) FROM extracts)
    WHERE {sql.IN_PERIOD}),
validated AS (SELECT *, {sql.VALIDATION_REASON} AS fail_reason FROM combined),
failed_validation AS (SELECT * FROM validated WHERE fail_reason IS NOT NULL),
valid AS (SELECT * EXCLUDE (fail_reason) FROM validated WHERE fail_reason IS NULL)"""

# CTEs that read ``typed`` (with numeric lease year and price) and produce ``ordinary`` (no duplicates or anomalies).
_DUPLICATES_AND_ANOMALIES = f"""
ranked AS (
    SELECT {sql.SALE_COLUMNS}, {sql.LEASE},
           row_number() OVER (PARTITION BY {sql.BUSINESS_KEY} ORDER BY resale_price DESC NULLS LAST) AS place
    FROM typed),
failed_duplicates AS (SELECT {_CLEANED}, 'duplicate_key_lower_price' AS fail_reason FROM ranked WHERE place > 1),
scored AS (SELECT *, {sql.ANOMALOUS} AS anomalous FROM ranked WHERE place = 1),
failed_anomalies AS (SELECT {_CLEANED}, 'anomalous_price' AS fail_reason FROM scored WHERE anomalous),
ordinary AS (SELECT {_CLEANED} FROM scored WHERE NOT anomalous)"""


def _transform_ctes(cleaned_table: str) -> str:
    return f"""
identified AS (
    SELECT *, row_number() OVER (PARTITION BY resale_identifier ORDER BY resale_price DESC, {sql.BUSINESS_KEY}) AS place
    FROM (SELECT *, {sql.IDENTIFIER} AS resale_identifier FROM {cleaned_table})),
failed_transform_duplicates AS (
    SELECT * EXCLUDE (place), 'transform_duplicate_identifier' AS fail_reason FROM identified WHERE place > 1),
transformed AS (SELECT * EXCLUDE (place) FROM identified WHERE place = 1),
hashed AS (SELECT {_CLEANED}, sha256(resale_identifier) AS resale_identifier_hashed FROM transformed)"""


FULL_RUN_STEPS = f"""{_INGEST},
tidy AS (
    SELECT * REPLACE ({sql.map_columns(sql.tidy, [*_ALL_TEXT, "lease_commence_date"])},
                      {sql.map_columns(sql.number, ["floor_area_sqm", "resale_price"])})
    FROM valid),
failed_cleaning AS (SELECT *, 'additional_cleaning_failed' AS fail_reason FROM tidy WHERE NOT {sql.IN_RANGE}),
typed AS (SELECT * REPLACE ({sql.map_columns(sql.number, ["lease_commence_date"])}) FROM tidy WHERE {sql.IN_RANGE}),
{_DUPLICATES_AND_ANOMALIES},
cleaned AS (SELECT * FROM ordinary),
{_transform_ctes("cleaned")},
failed_records AS (
    SELECT * REPLACE ({sql.map_columns(sql.number, sql.NUMERIC_COLUMNS)}) FROM (SELECT DISTINCT * FROM failed_validation)
    UNION ALL BY NAME
    SELECT * REPLACE ({sql.map_columns(sql.number, ["lease_commence_date"])}) FROM (SELECT DISTINCT * FROM failed_cleaning)
    UNION ALL BY NAME SELECT DISTINCT * FROM failed_duplicates
    UNION ALL BY NAME SELECT DISTINCT * FROM failed_anomalies
    UNION ALL BY NAME SELECT DISTINCT * FROM failed_transform_duplicates)"""

_STANDALONE_STEPS = f"""{_INGEST},
typed AS (SELECT * REPLACE ({sql.map_columns(sql.number, ["lease_commence_date", "resale_price"])}) FROM valid),
{_DUPLICATES_AND_ANOMALIES},
tidy AS (
    SELECT * REPLACE ({sql.map_columns(sql.tidy, _ALL_TEXT)}, {sql.map_columns(sql.number, ["floor_area_sqm"])}) FROM ordinary),
failed_additional_cleaning AS (
    SELECT *, 'additional_cleaning_failed' AS fail_reason FROM tidy WHERE NOT {sql.IN_RANGE}),
cleaned AS (SELECT * FROM tidy WHERE {sql.IN_RANGE}),
reloaded AS (SELECT * REPLACE ({sql.map_columns(sql.unmarked, _ALL_TEXT)}) FROM cleaned),
{_transform_ctes("reloaded")}"""


def _count(dataset: str) -> str:
    return f"(SELECT count(*) FROM {dataset})"


def _union_all(queries) -> str:
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def _as_number(name: str) -> str:
    """Build SQL that converts a numeric or string column to a number."""
    return sql.number(f"{name}::VARCHAR")


FULL_RUN = f"WITH {FULL_RUN_STEPS} SELECT * FROM hashed"

FULL_RUN_CLEANED_LAYER = f"WITH {FULL_RUN_STEPS} SELECT * FROM cleaned"

FULL_RUN_FAILED_RECORDS = f"WITH {FULL_RUN_STEPS} SELECT {_CLEANED}, resale_identifier, fail_reason FROM failed_records"

FULL_RUN_SUMMARY = f"""
WITH {FULL_RUN_STEPS}
SELECT {_count("combined")} AS original_records,
       {_count("failed_validation")} AS validation_failures,
       {_count("failed_cleaning")} AS cleaning_failures,
       {_count("failed_duplicates")} AS duplicate_failures,
       {_count("failed_anomalies")} AS anomaly_failures,
       {_count("failed_transform_duplicates")} AS transform_duplicates,
       {_count("cleaned")} AS cleaned_records,
       {_count("transformed")} AS transformed_records,
       {_count("hashed")} AS hashed_records,
       {_count("failed_records")} AS total_failed_records
"""

_FULL_RUN_REJECTS = [
    "failed_validation",
    "failed_cleaning",
    "failed_duplicates",
    "failed_anomalies",
]
_CLEANING_REJECTS = [
    "failed_validation",
    "failed_duplicates",
    "failed_anomalies",
    "failed_additional_cleaning",
]
_TRANSFORM_OUTPUTS = ["transformed", "hashed", "failed_transform_duplicates"]

FULL_RUN_RESTART = f"WITH {FULL_RUN_STEPS}\n" + _union_all(
    f"""SELECT '{name}' AS dataset, count(*) AS row_count,
        coalesce(sum({_as_number("resale_price")}), 0) AS price_total FROM {name}"""
    for name in [
        "combined",
        "cleaned",
        *_FULL_RUN_REJECTS,
        *_TRANSFORM_OUTPUTS,
        "failed_records",
    ]
)

INGEST_EXTRACTS = f"WITH {_INGEST} SELECT * FROM combined"

INGEST_FOLDER_AUDIT = f"""
WITH {_INGEST}
SELECT count(*) AS combined_rows, 11 AS column_count,
       {sorted([*sql.SALE_COLUMNS.split(", "), "remaining_lease"])} AS column_names,
       min(month) AS first_month, max(month) AS last_month,
       {sorted(["cleaned", *_CLEANING_REJECTS, *_TRANSFORM_OUTPUTS])} AS absent_datasets
FROM combined
"""

STANDALONE_CLEANING_JOB = f"WITH {_STANDALONE_STEPS} SELECT * FROM cleaned"

STANDALONE_TRANSFORM_JOB = f"""
WITH {_STANDALONE_STEPS} SELECT *, sha256(resale_identifier) AS resale_identifier_hashed FROM transformed
"""

STAGED_RUN_INVENTORY = f"WITH {_STANDALONE_STEPS}\n" + _union_all(
    f"""SELECT '{name}' AS dataset, {"NULL" if name in _TRANSFORM_OUTPUTS else "count(*)"} AS rows_after_cleaning,
        count(*) AS rows_after_transform FROM {name}"""
    for name in ["combined", "cleaned", *_CLEANING_REJECTS, *_TRANSFORM_OUTPUTS]
)

CLEANING_RECONCILIATION = f"""
WITH {_STANDALONE_STEPS},
counts AS (
    SELECT {_count("combined")} AS combined_rows, {sql.map_columns(_count, _CLEANING_REJECTS)},
           {_count("cleaned")} AS cleaned_rows)
SELECT *, combined_rows - {" - ".join(_CLEANING_REJECTS)} AS expected_cleaned,
       expected_cleaned = cleaned_rows AS balanced
FROM counts
"""

_AUDIT_FIGURES = [
    ("shape", "rows", "count(*)"),
    ("shape", "columns", "12 + 0 * count(*)"),
    *(("nulls", name, f"count(*) - count({name})") for name in _CLEANED.split(", ")),
    ("price", "count", "count(resale_price)"),
    ("price", "mean", "avg(resale_price)"),
    ("price", "std", "stddev_samp(resale_price)"),
    ("price", "min", "min(resale_price)"),
    ("price", "q1", "quantile_cont(resale_price, 0.25)"),
    ("price", "median", "quantile_cont(resale_price, 0.5)"),
    ("price", "q3", "quantile_cont(resale_price, 0.75)"),
    ("price", "max", "max(resale_price)"),
]

CLEANED_LAYER_AUDIT = f"""
WITH {_STANDALONE_STEPS}
SELECT 'town' AS section, town AS item, count(*)::DOUBLE AS figure FROM reloaded GROUP BY town
UNION ALL SELECT 'flat_type', flat_type, count(*) FROM reloaded GROUP BY flat_type
UNION ALL {_union_all(f"SELECT '{section}', '{item}', {agg_expr} FROM reloaded" for section, item, agg_expr in _AUDIT_FIGURES)}
"""

QUARANTINE_PREVIEW = f"WITH {_STANDALONE_STEPS}\n" + _union_all(
    f"""SELECT '{name}' AS dataset, (row_number() OVER (ORDER BY {sql.SALE_COLUMNS}, fail_reason))::INT AS place,
               {sql.SALE_COLUMNS}, fail_reason
        FROM (SELECT * REPLACE ({sql.map_columns(_as_number, sql.NUMERIC_COLUMNS)}) FROM {name}) QUALIFY place <= 5"""
    for name in _CLEANING_REJECTS
)

STORED_LAYER_PREVIEW = f"""
WITH {_STANDALONE_STEPS},
stored AS (
    SELECT * REPLACE ({sql.map_columns(sql.number, sql.NUMERIC_COLUMNS)}), 'combined' AS dataset FROM combined
    UNION ALL BY NAME SELECT *, 'cleaned' AS dataset, resale_price AS first_key FROM reloaded
    UNION ALL BY NAME SELECT *, 'transformed' AS dataset FROM transformed
    UNION ALL BY NAME SELECT *, 'hashed' AS dataset FROM hashed
    UNION ALL BY NAME
    SELECT *, 'failed_transform_duplicates' AS dataset, resale_price AS first_key FROM failed_transform_duplicates)
SELECT dataset,
       row_number() OVER (
           PARTITION BY dataset
           ORDER BY first_key DESC, month, town, if(first_key IS NULL, block, NULL), {sql.SALE_COLUMNS}, remaining_lease
       ) AS row_position,
       count(*) OVER (PARTITION BY dataset) AS total_rows,
       {_CLEANED}, resale_identifier, resale_identifier_hashed, fail_reason
FROM stored
QUALIFY if(dataset = 'combined', row_position <= 5 OR row_position > total_rows - 5, row_position <= 10)
"""

IDENTIFIER_AUDIT = f"""
WITH {_STANDALONE_STEPS},
audited AS (
    SELECT 'transformed' AS dataset, resale_identifier AS value FROM transformed
    UNION ALL SELECT 'failed_transform_duplicates', resale_identifier FROM failed_transform_duplicates
    UNION ALL SELECT 'hashed', resale_identifier_hashed FROM hashed),
lengths AS (SELECT dataset, length(value)::INT AS value_length, count(*) AS length_rows FROM audited GROUP BY ALL),
totals AS (
    SELECT dataset, count(*) AS total_rows, count(DISTINCT value) AS distinct_values,
           count(*) = count(DISTINCT value) AS all_unique,
           bool_and(coalesce(if(dataset = 'hashed', length(value) = 64, value LIKE 'S%'), false)) AS format_ok
    FROM audited GROUP BY dataset)
SELECT *, dataset <> 'hashed' AS has_plain_identifier FROM lengths JOIN totals USING (dataset)
"""

GATE_ORDER_COMPARISON = f"""
SELECT {sql.SALE_COLUMNS}, count(*) FILTER (job = 'full') AS full_run_rows, count(*) FILTER (job <> 'full') AS standalone_rows
FROM (SELECT *, 'full' AS job FROM ({FULL_RUN_CLEANED_LAYER})
      UNION ALL SELECT *, 'standalone' FROM ({STANDALONE_CLEANING_JOB}))
GROUP BY {sql.SALE_COLUMNS} HAVING full_run_rows <> standalone_rows
"""

IDENTIFIER_DEDUP_BIAS = f"""
WITH {FULL_RUN_STEPS},
before AS (
    SELECT year(month)::INT AS sale_year, town, flat_type, count(*) AS cleaned_rows, avg(resale_price) AS cleaned_mean
    FROM cleaned GROUP BY ALL),
after AS (
    SELECT year(month)::INT AS sale_year, town, flat_type, count(*) AS kept, avg(resale_price) AS published_mean
    FROM hashed GROUP BY ALL)
SELECT before.*, coalesce(kept, 0) AS published_rows, published_mean, published_rows / cleaned_rows AS kept_share,
       published_mean / cleaned_mean AS price_lift
FROM before LEFT JOIN after USING (sale_year, town, flat_type)
"""
