"""Helpers for building small test DataFrames and comparing results."""

import csv
import gzip
import math
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from gatehouse.runtime.actions import create_small_dataframe
from gatehouse.schema import INGEST_METADATA_COLUMNS, RECORD_SCHEMA, SALE_COLUMNS

# Baseline sale that passes every quality gate under the default policy. All test sales are synthetic.
SALE = {
    "month": date(2012, 1, 1),
    "town": "ANG MO KIO",
    "flat_type": "3 ROOM",
    "block": "19",
    "street_name": "STREET 1",
    "storey_range": "01 TO 03",
    "floor_area_sqm": 67.0,
    "flat_model": "Improved",
    "lease_commence_date": 1979.0,
    "resale_price": 230_000.0,
}


def records(spark, overrides, first_id=1):
    """Build a DataFrame with one record per entry in ``overrides``, using ``SALE`` for default values."""
    rows = [
        {
            "record_id": record_id,
            "received_at": datetime(2012, 2, 1),
            **SALE,
            **override,
        }
        for record_id, override in enumerate(overrides, first_id)
    ]
    return create_small_dataframe(
        spark,
        (
            [row[name] for name in (*INGEST_METADATA_COLUMNS, *SALE_COLUMNS)]
            for row in rows
        ),
        RECORD_SCHEMA,
    )


def make_price_overrides(*prices, **common_fields):
    """Return overrides for :func:`records` that produce one record per price."""
    return [{"resale_price": price, **common_fields} for price in prices]


def collect_column_by_id(df, column_name):
    """Collect a column's values, ordered by ``record_id``."""
    return [
        row[column_name] for row in sorted(df.collect(), key=lambda row: row.record_id)
    ]


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate ``expression`` for each input value, supplied in a column named ``value``."""
    df = create_small_dataframe(
        spark, enumerate(values), f"record_id long, value {data_type}"
    )
    return collect_column_by_id(df.withColumn("result", expression), "result")


def clusters_of(edges):
    """Map each node in ``edges`` to the set of nodes in its connected component."""
    clusters = {}
    for a, b in edges:
        smaller, larger = sorted(
            (clusters.setdefault(a, {a}), clusters.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            clusters.update(dict.fromkeys(smaller, larger))
    frozen_clusters = {
        id(cluster): frozenset(cluster)
        for cluster in {id(c): c for c in clusters.values()}.values()
    }
    return {node: frozen_clusters[id(cluster)] for node, cluster in clusters.items()}


def normalize_value(value):
    """Trim and uppercase strings; return other values unchanged."""
    return value.strip().upper() if isinstance(value, str) else value


def read_rows(data_dir, table_name):
    """Read a Parquet table as dictionaries without Spark, replacing NaN and infinities with None."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [
        {
            k: None if isinstance(v, float) and not math.isfinite(v) else v
            for k, v in row.items()
        }
        for row in rows
    ]


def read_stored_records(dataset_dir):
    """Read a dataset's CSV part files in filename order without Spark."""
    rows = []
    for part_path in sorted(Path(dataset_dir).glob("part-*.csv*")):
        with (gzip.open if part_path.suffix == ".gz" else open)(
            part_path, "rt", newline="", encoding="utf-8"
        ) as file:
            rows += csv.DictReader(file)
    return rows


def run_sql(query, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual_df, query, data_dir):
    expected = run_sql(query, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, zip(*expected.to_pydict().values()))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows and duplicate counts match, ignoring order and comparing floats within ``tolerance``."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            _values_equal(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row!r:.600} is not {expected_row!r:.600}"
    assert len(actual) == len(expected)


def _sorted_rows(rows):
    def sort_key(row):
        non_float_key = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_key, [
            float(f"{value:.9g}") if isinstance(value, float) else -math.inf
            for value in row
        ]

    if hasattr(rows, "toArrow"):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
