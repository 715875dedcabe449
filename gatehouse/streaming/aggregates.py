"""Running aggregates over all records received. Each micro-batch is pre-aggregated map-side before the state update."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatehouse.operators.columns import normalize_text
from gatehouse.operators.duplicates import winning_records
from gatehouse.operators.row_gates import validate
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.schema import BUSINESS_KEY, FAIL_REASON, PRICE, SALE_COLUMNS
from gatehouse.sources.store import month_partition
from gatehouse.streaming.sinks import read_upserted_table, build_upsert_writer

MONTHLY_GROUP = ("month", "town", "flat_type")


def track_highest_prices(records: DataFrame, root: str) -> DataStreamWriter:
    """Upsert the highest-priced record per business key, with a count of the records it ``superseded``.

    State grows by one entry per key, so start this job within
    :func:`~gatehouse.streaming.state.use_rocksdb_state_store`.
    """
    highest_prices_df = winning_records(
        records, BUSINESS_KEY, (F.count("*") - 1).alias("superseded")
    )
    return build_upsert_writer(highest_prices_df, root, BUSINESS_KEY, month_partition())


def read_highest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Read the table that :func:`track_highest_prices` maintains at ``root``."""
    return read_upserted_table(spark, root, BUSINESS_KEY).select(
        "record_id", *SALE_COLUMNS, "superseded"
    )


def track_monthly_averages(
    records: DataFrame, root: str, policy: Policy = DEFAULT_POLICY
) -> DataStreamWriter:
    """Upsert the average price per month, town and flat type, both with and without late-arriving records.

    A record is on time if it arrives by the end of the month after its sale.
    """
    is_on_time = F.col("received_at").cast("date") < F.add_months("month", 2)
    valid_df = records.filter(F.col(PRICE) > policy.price_floor).dropna(
        subset=list(MONTHLY_GROUP)
    )
    averages_df = (
        normalize_text(valid_df)
        .withColumn("month", F.trunc("month", "month"))
        .groupBy(*MONTHLY_GROUP)
        .agg(
            F.count("*").alias("sale_count"),
            F.avg(PRICE).alias("avg_price"),
            F.count_if(~is_on_time).alias("late_count"),
            F.avg(F.when(is_on_time, F.col(PRICE))).alias("on_time_avg_price"),
        )
    )
    return build_upsert_writer(averages_df, root, MONTHLY_GROUP)


def read_monthly_averages(spark: SparkSession, root: str) -> DataFrame:
    """Read the table that :func:`track_monthly_averages` maintains at ``root``."""
    return read_upserted_table(spark, root, MONTHLY_GROUP)


def track_reject_rate(
    records: DataFrame, root: str, policy: Policy = DEFAULT_POLICY, days: int = 7
) -> DataStreamWriter:
    """Upsert the validation failure rate over sliding windows of arrival time that start every midnight."""
    validated_df = validate(records, policy).rows.select(
        "received_at", F.col(FAIL_REASON).isNotNull().alias("failed")
    )
    window_counts_df = validated_df.groupBy(
        F.window("received_at", f"{days} days", "1 day")
    ).agg(F.count("*").alias("records"), F.count_if("failed").alias("rejected"))
    rates_df = window_counts_df.select(
        F.col("window.start").cast("date").alias("window_start"),
        "records",
        "rejected",
        (F.col("rejected") / F.col("records")).alias("reject_rate"),
    )
    return build_upsert_writer(rates_df, root, ["window_start"])


def read_reject_rate(spark: SparkSession, root: str) -> DataFrame:
    """Read the table that :func:`track_reject_rate` maintains at ``root``."""
    return read_upserted_table(spark, root, ["window_start"])
