"""Impact analysis of the quality gates, including their sensitivity to execution order and late-arriving data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.anomalies import PEER_GROUP, reject_anomalous_prices
from gatehouse.operators.columns import union_tables
from gatehouse.operators.duplicates import highest_price_record_id, winning_records
from gatehouse.operators.identifiers import with_identifier_hash
from gatehouse.operators.row_gates import clean, validate
from gatehouse.operators.verdict import Verdict
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.runtime.scratch import stage
from gatehouse.schema import (
    BUSINESS_KEY,
    FAIL_REASON,
    HASHED_IDENTIFIER,
    PRICE,
    SALE_COLUMNS,
)
from gatehouse.sources.layers import FAILED_TRANSFORM_DUPLICATES, HASHED


def trace_records(
    rejects: Mapping[str, DataFrame], identifier_verdict: Verdict
) -> DataFrame:
    """Return each record's destination ``dataset``, its ``fail_reason`` and, if it was published, its hash.

    Use this to find out why a sale is missing from the hashed layer.
    """
    quarantines = {**rejects, FAILED_TRANSFORM_DUPLICATES: identifier_verdict.rejected}
    rejected_dfs = [
        df.select("record_id", F.lit(name).alias("dataset"), FAIL_REASON)
        for name, df in quarantines.items()
    ]
    published = with_identifier_hash(identifier_verdict.passed).select(
        "record_id", F.lit(HASHED).alias("dataset"), HASHED_IDENTIFIER
    )
    return union_tables([*rejected_dfs, published])


def compare_publications(old_layer: DataFrame, new_layer: DataFrame) -> DataFrame:
    """Diff two hashed layers, labelling each changed hash as ``added``, ``withdrawn`` or ``reassigned``.

    A hash is not a stable key: a late-arriving sale can change its month's price code or supersede another sale.
    """
    old_layer, new_layer = (
        layer.select(HASHED_IDENTIFIER, F.col("record_id").alias(name))
        for layer, name in ((old_layer, "old_record_id"), (new_layer, "new_record_id"))
    )
    change_type = (
        F.when(F.col("old_record_id").isNull(), "added")
        .when(F.col("new_record_id").isNull(), "withdrawn")
        .when(F.col("old_record_id") != F.col("new_record_id"), "reassigned")
    )
    return (
        old_layer.join(new_layer, HASHED_IDENTIFIER, "full")
        .withColumn("change", change_type)
        .filter(F.col("change").isNotNull())
    )


def compare_gate_orders(full_run: DataFrame, standalone: DataFrame) -> DataFrame:
    """Return sales whose row counts differ between two cleaned layers."""
    combined = full_run.select(*SALE_COLUMNS, F.lit(True).alias("from_full_run")).union(
        standalone.select(*SALE_COLUMNS, F.lit(False))
    )
    return (
        combined.groupBy(*SALE_COLUMNS)
        .agg(
            F.count_if("from_full_run").alias("full_run_rows"),
            F.count_if(~F.col("from_full_run")).alias("standalone_rows"),
        )
        .filter(F.col("full_run_rows") != F.col("standalone_rows"))
    )


def compute_publication_bias(identifier_verdict: Verdict) -> DataFrame:
    """Compute the identifier gate's pass rate and lift in mean price per year, town and flat type.

    Deduplication always keeps the highest price, which biases the published means upwards.
    """
    is_published = F.col(FAIL_REASON).isNull()
    return (
        identifier_verdict.rows.groupBy(
            F.year("month").alias("sale_year"), "town", "flat_type"
        )
        .agg(
            F.count("*").alias("cleaned_rows"),
            F.avg(PRICE).alias("cleaned_mean"),
            F.count_if(is_published).alias("published_rows"),
            F.avg(F.when(is_published, F.col(PRICE))).alias("published_mean"),
        )
        .withColumn("kept_share", F.col("published_rows") / F.col("cleaned_rows"))
        .withColumn("price_lift", F.try_divide("published_mean", "cleaned_mean"))
    )


def find_changed_outcomes(
    records: DataFrame, is_earlier: Column, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return records matching ``is_earlier`` whose cleaning outcome changes once all records have arrived.

    Invalid records and rejected duplicates stay rejected, so only the record previously retained for each key can
    change outcome. One aggregation finds each key's old and new retained record, to avoid running the gates twice.
    """
    valid = clean(validate(records, policy).passed, policy).passed
    deduplicated = winning_records(
        valid,
        BUSINESS_KEY,
        highest_price_record_id(among=is_earlier).alias("old_winner"),
        F.max(F.when(is_earlier, F.col(PRICE))).alias("old_price"),
    )
    outcomes = stage(
        deduplicated.select(
            *PEER_GROUP,
            "old_winner",
            "old_price",
            "record_id",
            F.col(PRICE).alias("new_price")
        )
    )
    for price_col, outcome_col in (
        ("old_price", "old_outcome"),
        ("new_price", "new_outcome"),
    ):
        verdict = reject_anomalous_prices(
            outcomes.withColumn(PRICE, F.col(price_col)), policy
        )
        outcomes = verdict.rows.withColumn(
            outcome_col,
            F.when(F.col(FAIL_REASON).isNull(), "cleaned").otherwise("anomalous"),
        )

    is_superseded = F.col("record_id") != F.col("old_winner")
    return (
        outcomes.withColumn(
            "new_outcome",
            F.when(is_superseded, "duplicate").otherwise(F.col("new_outcome")),
        )
        .filter(
            F.col("old_winner").isNotNull()
            & (F.col("old_outcome") != F.col("new_outcome"))
        )
        .select(F.col("old_winner").alias("record_id"), "old_outcome", "new_outcome")
    )
