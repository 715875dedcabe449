"""Queries that read, validate, write and preview sales files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.duplicates import price_desc_order
from gatehouse.operators.ordering import (
    PUBLICATION_ORDER,
    ascending,
    sort_and_checkpoint,
    with_global_row_number,
)
from gatehouse.operators.profile import preview
from gatehouse.plans.cleaning import clean_text_first, write_cleaning
from gatehouse.policy import DEFAULT_POLICY
from gatehouse.quality.uploads import summarize_header_layouts, validate_uploads
from gatehouse.runtime.scratch import new_unique_path, stage
from gatehouse.schema import CLEANED_COLUMNS, PRICE, SALE_COLUMNS
from gatehouse.sources.csv_files import write_csv
from gatehouse.sources.layers import OutputFolder, read_layer
from gatehouse.sources.tables import load_policy, load_records, load_uploads
from gatehouse.sources.uploads import KNOWN_COLUMNS, parse_uploads

RECORD_ORDER = (*PUBLICATION_ORDER, "record_id")


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploads into one DataFrame of strings, quarantining records with more fields than their header."""
    parsed = parse_uploads(load_uploads(spark, data_dir))
    write_csv(parsed.long_records, new_unique_path(spark, "failed_uploads"))
    return parsed.records.select("file_id", *KNOWN_COLUMNS)


def upload_preflight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload for issues that would fail or corrupt its load, and flag duplicates of earlier files."""
    return validate_uploads(load_uploads(spark, data_dir))


def upload_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in uploads: each header layout, when it was seen and how it differs from the sale columns."""
    return summarize_header_layouts(load_uploads(spark, data_dir))


def clean_with_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the loadable uploads and write the result with the union of their header columns.

    ``remarks`` is the only extra column included in the returned DataFrame.
    """
    policy = load_policy(spark, data_dir)
    parsed = parse_uploads(load_uploads(spark, data_dir))
    loadable_file_ids = stage(parsed.inspection().passed.select("file_id"))
    cleaning_result = clean_text_first(
        parsed.sales_with_all_columns(loadable_file_ids, policy, ["remarks"]), policy
    )
    write_cleaning(cleaning_result, OutputFolder(spark, new_unique_path(spark, "run")))
    remarks = (
        F.col("remarks")
        if "remarks" in cleaning_result.cleaned.columns
        else F.lit(None).cast("string")
    )
    return cleaning_result.cleaned.select(*CLEANED_COLUMNS, remarks.alias("remarks"))


def csv_layer_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an earlier snapshot of a CSV layer with all records, then read the layer back.

    The earlier snapshot contains the records received before the start of the reporting period.
    """
    records = load_records(spark, data_dir)
    path = new_unique_path(spark, "records")
    for snapshot in (
        records.filter(F.col("received_at") < DEFAULT_POLICY.first_day),
        records,
    ):
        write_csv(snapshot.select("record_id", *SALE_COLUMNS), path)
    return read_layer(spark, path).withColumn(
        "record_id", F.col("record_id").cast("long")
    )


def sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records to CSV sorted by month, town and block, and return each record's global row number."""
    sorted_df = sort_and_checkpoint(
        load_records(spark, data_dir).select("record_id", *SALE_COLUMNS),
        ascending(RECORD_ORDER),
    )
    write_csv(sorted_df, new_unique_path(spark, "sorted_export"))
    return with_global_row_number(sorted_df, "row_position").select(
        "record_id", "row_position", *PUBLICATION_ORDER
    )


def sort_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the records by descending price, the precedence used by both deduplication gates."""
    sorted_df = sort_and_checkpoint(
        load_records(spark, data_dir).select("record_id", PRICE),
        price_desc_order(["record_id"]),
    )
    return with_global_row_number(sorted_df, "price_rank")


def layer_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five records by month, town and block, with the total row count and month range."""
    return preview(
        load_records(spark, data_dir).select("record_id", *SALE_COLUMNS), RECORD_ORDER
    )
