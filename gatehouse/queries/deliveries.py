"""Incremental loads that build persisted tables one delivery at a time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.months import is_in_months
from gatehouse.incremental.history import build_price_history
from gatehouse.incremental.identifier_layer import IdentifierLayer
from gatehouse.incremental.merge import HighestPriceTable
from gatehouse.incremental.quarantine import REPAIRED_COLUMNS, Quarantine
from gatehouse.operators.columns import union_tables
from gatehouse.runtime.scratch import new_unique_path, stage
from gatehouse.sources.tables import load_policy, load_records

# First day of the later delivery, for queries that split the records into two deliveries.
LATE_DELIVERY_START = date(2016, 1, 1)


def received_early() -> Column:
    """Return a predicate matching rows received before ``LATE_DELIVERY_START``."""
    return F.col("received_at") < LATE_DELIVERY_START


def split_deliveries(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into an earlier and a later delivery at ``LATE_DELIVERY_START``."""
    return df.filter(received_early()), df.filter(~received_early())


def merge_highest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each yearly delivery into a table of the highest price per business key, and return the table.

    The last delivery is merged twice to simulate a retry. The merge is idempotent, so the retry is a no-op.
    """
    table, deliveries = _merge_by_year(load_records(spark, data_dir))
    table.merge(deliveries[-1])
    return table.winners()


def retract_delivery(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """Retract one year's delivery from the highest-price table and return the outcome for each affected key.

    The delivery is retracted twice to simulate a retry. Retraction is idempotent, so the retry is a no-op.
    """
    records = load_records(spark, data_dir)
    table, _ = _merge_by_year(records)
    faulty_delivery = records.filter(_received_in(year))
    return union_tables(
        [table.retract(faulty_delivery), table.retract(faulty_delivery)]
    )


def winning_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of the highest price per business key."""
    path = new_unique_path(spark, "price_history")
    build_price_history(load_records(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def rebuild_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the later delivery into an identifier layer built from the earlier one, and report changes per month."""
    early_delivery, late_delivery = split_deliveries(load_records(spark, data_dir))
    layer = IdentifierLayer(spark, new_unique_path(spark, "identifier_layer"))

    def count_by_month(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("month").agg(F.count("*").alias(count_col))

    def sum_or_zero(count_col: str) -> Column:
        return F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col)

    layer.add(early_delivery)
    before_counts = stage(count_by_month(layer.records(), "rows_before"))
    rebuilt_months = layer.add(late_delivery)
    after_counts = count_by_month(layer.records(), "rows_after")
    change_counts = count_by_month(layer.changes(), "changed_identifiers")
    grouped_by_month = union_tables(
        [before_counts, after_counts, change_counts]
    ).groupBy("month")
    return grouped_by_month.agg(
        sum_or_zero("rows_before"),
        sum_or_zero("rows_after"),
        is_in_months("month", rebuilt_months).alias("rebuilt"),
        sum_or_zero("changed_identifiers"),
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the records, then repair and replay the rejects, returning their old and new fail reasons."""
    quarantine = Quarantine(
        spark, new_unique_path(spark, "quarantine"), load_policy(spark, data_dir)
    )
    quarantine.admit("all records", load_records(spark, data_dir))
    return quarantine.replay().select(
        "record_id", *REPAIRED_COLUMNS, "old_reason", "new_reason"
    )


def _merge_by_year(records: DataFrame) -> tuple[HighestPriceTable, list[DataFrame]]:
    """Merge one delivery per received year into a new table, and return the table and the deliveries."""
    years = sorted(
        year for (year,) in records.select(F.year("received_at")).distinct().collect()
    )
    deliveries = [records.filter(_received_in(year)) for year in years] or [records]
    table = HighestPriceTable(
        records.sparkSession, new_unique_path(records.sparkSession, "highest_prices")
    )
    for delivery in deliveries:
        table.merge(delivery)
    return table, deliveries


def _received_in(year: int) -> Column:
    """Match rows received in ``year``, using a range predicate that can be pushed down to the Parquet scan."""
    year_start = F.lit(date(year, 1, 1))
    return (F.col("received_at") >= year_start) & (
        F.col("received_at") < F.add_months(year_start, 12)
    )
