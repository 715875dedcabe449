"""SQL fragments shared by the DuckDB reference queries.

The queries expect each table to be registered as a view of the same name. They favour readability
over scalability, using windows and self-joins where the library avoids them.
"""

from collections.abc import Iterable

BUSINESS_KEY = "month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model, lease_commence_date"
SALE_COLUMNS = f"{BUSINESS_KEY}, resale_price"
TEXT_COLUMNS = (
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "flat_model",
)
NUMERIC_COLUMNS = ("floor_area_sqm", "lease_commence_date", "resale_price")

IN_PERIOD = "month BETWEEN DATE '2012-01-01' AND DATE '2016-12-31'"
IN_RANGE = "coalesce(resale_price > 0 AND floor_area_sqm BETWEEN 20 AND 400, false)"
RECEIVED_EARLY = "received_at < TIMESTAMP '2016-01-01'"

_WHITESPACE_PATTERN = r"[\p{Z}\x09-\x0d\x1c-\x1f\x85]"
_NULL_MARKERS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def tidy(text: str) -> str:
    """Return SQL that trims and uppercases text. DuckDB's case mapping is one-to-one, so sharp s is expanded first."""
    return f"upper(replace({trim(text)}, chr(223), 'ss'))"


def unmarked(text: str) -> str:
    """Return SQL that replaces missing-value markers with null."""
    return f"CASE WHEN {text} NOT IN ({_NULL_MARKERS}) THEN {text} END"


def finite(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    """Return SQL that parses text as a double, yielding null unless it is a finite number."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = finite(f"try_cast({trim(text)} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({trim(text)}, '{pattern}') THEN {value} END"


def parse_month(text: str) -> str:
    """Return SQL that parses a year-month string as the first day of that month, yielding null if malformed."""
    pattern = "[0-9]{4}-(0?[1-9]|1[0-2])"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} || '-01' AS DATE) END"


def map_columns(transform, columns: Iterable[str]) -> str:
    """Build a select list that applies ``transform`` to each column, preserving the column names."""
    return ", ".join(f"{transform(name)} AS {name}" for name in columns)


def is_listed(field: str) -> str:
    """Return a SQL predicate that checks whether the uppercased field is in its code list."""
    return f"coalesce(upper({field}) IN (SELECT allowed_value FROM allowed_values WHERE field_name = '{field}'), false)"


NORMALIZED_TEXT = map_columns(tidy, TEXT_COLUMNS)

FIELD_RULES = {
    "invalid_date": f"coalesce({IN_PERIOD}, false)",
    "invalid_town": is_listed("town"),
    "invalid_flat_type": is_listed("flat_type"),
    "invalid_flat_model": is_listed("flat_model"),
    "invalid_storey_range": r"coalesce(regexp_full_match(storey_range, '\p{Nd}{2} TO \p{Nd}{2}\n?'), false)",
}
VALIDATION_REASON = "nullif({}, '')".format(
    " || ".join(
        f"CASE WHEN {rule} THEN '' ELSE '{code};' END"
        for code, rule in FIELD_RULES.items()
    )
)

LEASE_DAYS = """CASE WHEN month IS NOT NULL AND trunc(lease_commence_date + 99) BETWEEN 1 AND 9999
    THEN greatest(make_date(trunc(lease_commence_date + 99)::INT, 1, 1) - month, 0) END"""
LEASE_TEXT = (
    f"({LEASE_DAYS} // 365) || ' Years ' || ({LEASE_DAYS} % 365 // 30) || ' Months'"
)
LEASE = f"lease_commence_date + 99 AS lease_end_year, {LEASE_TEXT} AS remaining_lease"

Z_SCORE = """(resale_price - avg(resale_price) OVER (PARTITION BY flat_type, town))
    / nullif(stddev_samp(resale_price) OVER (PARTITION BY flat_type, town), 0)"""
ANOMALOUS = f"""coalesce(resale_price <= 10000
    OR (flat_type IS NOT NULL AND town IS NOT NULL AND abs({Z_SCORE}) > 3), false)"""


def price_code(window: str = "") -> str:
    """Return SQL that derives the price code from the exact mean price, as an aggregate or over a window."""
    scaled_sum = f"sum(round(resale_price * 1000000)::HUGEINT) {window}"
    truncated_mean = f"({scaled_sum} // (1000000::HUGEINT * nullif(count(resale_price) {window}, 0)))"
    return f"coalesce(lpad(left({truncated_mean}::VARCHAR, 2), 2, '0'), '00')"


IDENTIFIER = rf"""'S' || lpad(left(coalesce(regexp_extract(block, '\p{{Nd}}+'), ''), 3), 3, '0')
    || CASE WHEN flat_type IS NULL THEN '00' ELSE {price_code("OVER (PARTITION BY month, town, flat_type)")} END
    || strftime(month, '%m') || nullif(left({tidy("town")}, 1), '')"""

RECORDS = f"records AS (SELECT * REPLACE ({map_columns(finite, NUMERIC_COLUMNS)}) FROM resale_records)"
NORMALIZED_RECORDS = (
    f"{RECORDS}, tidy AS (SELECT * REPLACE ({NORMALIZED_TEXT}) FROM records)"
)
VALIDATED = f"{RECORDS}, validated AS (SELECT *, {VALIDATION_REASON} AS fail_reason FROM records)"
IDENTIFIED = f"{RECORDS}, identified AS (SELECT *, {IDENTIFIER} AS resale_identifier FROM records)"

EXTRACTS = f"""extracts AS (
    SELECT source, {map_columns(unmarked, [*SALE_COLUMNS.split(", "), "remaining_lease"])}
    FROM (SELECT *, 'extract_2000' AS source FROM extract_2000
          UNION ALL BY NAME SELECT *, 'extract_2012' AS source FROM extract_2012
          UNION ALL BY NAME SELECT *, 'extract_2015' AS source FROM extract_2015
          UNION ALL BY NAME SELECT *, 'extract_2017' AS source FROM extract_2017))"""
