"""The input Parquet tables, all stored in one data directory.

``resale_records``
    Individual sales as received: ``record_id``, ``received_at`` and the typed sale columns.
``extract_2000``, ``extract_2012``, ``extract_2015``, ``extract_2017``
    The published extracts, with every column stored as a string.
``csv_uploads``
    Files from branch offices, one per row: ``file_id``, ``file_name``, ``received_at`` and ``content``.
``allowed_values``
    The code lists: ``field_name`` and ``allowed_value``.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.market.selection import filter_plausible_sales
from gatehouse.operators.code_lists import StoredCodeList
from gatehouse.operators.columns import coerce_numbers
from gatehouse.policy import Policy
from gatehouse.runtime.actions import map_concurrently
from gatehouse.schema import LEASE_YEAR, NUMERIC_COLUMNS
from gatehouse.sources.csv_files import write_csv
from gatehouse.sources.extracts import CsvSource, Extract

# Maps each extract table to the first month to include from it.
EXTRACT_TABLES = {
    "extract_2000": date(2012, 1, 1),
    "extract_2012": None,
    "extract_2015": None,
    "extract_2017": None,
}

# Code lists with up to this many values in total are inlined in the query plan. Larger ones are joined.
INLINE_CODE_VALUES = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the received sales, replacing NaN and infinite values with null."""
    return coerce_numbers(
        read_table(spark, data_dir, "resale_records"), NUMERIC_COLUMNS
    )


def load_plausible_sales(
    spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    """Load the records used for market metrics, filtering on stored values to allow predicate pushdown."""
    return coerce_numbers(
        filter_plausible_sales(read_table(spark, data_dir, "resale_records"), policy),
        [LEASE_YEAR],
    )


def load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files, one per row."""
    return read_table(spark, data_dir, "csv_uploads")


def load_extracts(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(EXTRACT_TABLES)
) -> list[Extract]:
    """Load the named extracts directly from their tables, along with their start months."""

    def load_extract(name: str, start_month: date | None) -> Extract:
        return Extract(name, read_table(spark, data_dir, name), start_month)

    return list(
        map_concurrently(
            load_extract, {name: EXTRACT_TABLES[name] for name in names}
        ).values()
    )


def export_extracts(
    spark: SparkSession, data_dir: str, output_dir: str, *, compressed: bool = False
) -> list[CsvSource]:
    """Export each extract to ``output_dir`` in its published format: CSV with its own header."""

    def export_extract(name: str, start_month: date | None) -> CsvSource:
        write_csv(
            read_table(spark, data_dir, name),
            f"{output_dir}/{name}",
            compressed=compressed,
        )
        return CsvSource(f"{output_dir}/{name}", start_month)

    return list(map_concurrently(export_extract, EXTRACT_TABLES).values())


def load_policy(spark: SparkSession, data_dir: str) -> Policy:
    """Load a policy with the default thresholds and the code lists in the data directory."""
    return policy_from_code_lists(read_table(spark, data_dir, "allowed_values"))


def policy_from_code_lists(allowed_values: DataFrame) -> Policy:
    """Build a policy with default thresholds and code lists from a table of ``field_name`` and ``allowed_value``."""
    entries = allowed_values.select("field_name", "allowed_value").take(
        INLINE_CODE_VALUES + 1
    )

    def get_code_list(field: str) -> Sequence[str]:
        if len(entries) <= INLINE_CODE_VALUES:
            return tuple(sorted({value for name, value in entries if name == field}))
        return StoredCodeList(
            allowed_values.filter(F.col("field_name") == field).select("allowed_value")
        )

    return Policy(
        towns=get_code_list("town"),
        flat_types=get_code_list("flat_type"),
        flat_models=get_code_list("flat_model"),
    )
