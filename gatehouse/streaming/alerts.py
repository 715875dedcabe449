"""Streaming alerts for incoming sales that are likely to fail the price anomaly check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatehouse.functions.numbers import exceeds_threshold, z_score
from gatehouse.operators.anomalies import PEER_GROUP, compute_price_statistics
from gatehouse.operators.columns import normalize_text
from gatehouse.operators.lookup import Lookup
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.schema import PRICE
from gatehouse.streaming.sinks import checkpoint_location

ALERT_SCHEMA = f"record_id long, alert string, {PRICE} double, baseline_mean double"


def build_price_baseline(cleaned_df: DataFrame) -> Lookup:
    """Snapshot the price mean and standard deviation per flat type and town from a cleaned layer."""
    return Lookup(compute_price_statistics(cleaned_df), PEER_GROUP)


def raise_price_alerts(
    records: DataFrame, root: str, baseline: Lookup, policy: Policy = DEFAULT_POLICY
) -> DataStreamWriter:
    """Append a ``floor``, ``low`` or ``high`` alert for each record whose price is anomalous against the baseline."""
    normalized_df = normalize_text(records.select("record_id", PRICE, *PEER_GROUP))
    score = z_score(PRICE, "price_mean", "price_std")
    alert_type = (
        F.when(F.col(PRICE) <= policy.price_floor, "floor")
        .when(exceeds_threshold(-score, policy.max_deviations), "low")
        .when(exceeds_threshold(score, policy.max_deviations), "high")
    )
    alerts_df = (
        baseline.attach(normalized_df)
        .select(
            "record_id",
            alert_type.alias("alert"),
            PRICE,
            F.col("price_mean").alias("baseline_mean"),
        )
        .filter(F.col("alert").isNotNull())
    )
    writer = alerts_df.writeStream.format("parquet").option("path", f"{root}/alerts")
    return writer.option("checkpointLocation", checkpoint_location(root))


def read_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Read the alerts that :func:`raise_price_alerts` has committed at ``root``."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/alerts")
