"""Pre-load validation of uploaded files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.lookup import attach
from gatehouse.schema import FAIL_REASON, SALE_COLUMNS
from gatehouse.sources.uploads import find_missing_columns, parse_uploads, with_header


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Report each file's errors, whether it is loadable and, for duplicates, the first file with the same content."""
    parsed = parse_uploads(uploads)
    files = parsed.files.select("file_id", "digest")
    digest_groups = files.groupBy("digest").agg(
        F.min("file_id").alias("copy_of"), F.count("*").alias("files")
    )
    matching_files = attach(
        files, digest_groups.filter(F.col("files") > 1), ["digest"], "inner"
    )
    duplicates = matching_files.filter(F.col("file_id") != F.col("copy_of")).select(
        "file_id", "copy_of"
    )
    results = (
        parsed.inspection()
        .rows.withColumn("loadable", F.col(FAIL_REASON).isNull())
        .drop(FAIL_REASON)
    )
    return results.join(duplicates, "file_id", "left")


def summarize_header_layouts(uploads: DataFrame) -> DataFrame:
    """Report each distinct header's file count, first and last seen dates, and missing or extra columns."""
    layouts = (
        with_header(uploads)
        .filter(F.size("header") > 0)
        .groupBy(F.array_join("header", ",").alias("layout"))
        .agg(
            F.min("header").alias("names"),
            F.count("*").alias("file_count"),
            F.min("received_at").cast("date").alias("first_seen"),
            F.max("received_at").cast("date").alias("last_seen"),
        )
    )
    return layouts.select(
        F.col("layout").alias("header"),
        "file_count",
        "first_seen",
        "last_seen",
        find_missing_columns(F.col("names")).alias("missing_columns"),
        F.sort_array(F.array_except("names", F.lit(list(SALE_COLUMNS)))).alias(
            "extra_columns"
        ),
    )
