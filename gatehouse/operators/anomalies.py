"""Reject sales whose prices are outliers among similar flats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.numbers import exceeds_threshold, z_score
from gatehouse.operators.lookup import attach
from gatehouse.operators.verdict import Verdict
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.schema import PRICE

ANOMALOUS_PRICE = "anomalous_price"
PEER_GROUP = ("flat_type", "town")


def compute_price_statistics(
    sales: DataFrame, keys: Sequence[str] = PEER_GROUP
) -> DataFrame:
    """Compute ``price_count``, ``price_mean`` and sample ``price_std`` per group, excluding sales with a null key."""
    # Merging partial aggregates can introduce floating-point noise, so use exact values when all prices are equal.
    is_constant = (F.min(PRICE) == F.max(PRICE)) & (F.count(PRICE) > 1)
    return (
        sales.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.count(PRICE).alias("price_count"),
            F.when(is_constant, F.min(PRICE))
            .otherwise(F.avg(PRICE))
            .alias("price_mean"),
            F.when(is_constant, 0.0).otherwise(F.stddev_samp(PRICE)).alias("price_std"),
        )
    )


def with_price_zscore(sales: DataFrame, keys: Sequence[str] = PEER_GROUP) -> DataFrame:
    """Add the group's ``price_mean`` and ``price_std``, and each sale's ``price_zscore`` within its group."""
    joined_df = attach(
        sales, compute_price_statistics(sales, keys).drop("price_count"), keys
    )
    return joined_df.withColumn(
        "price_zscore", z_score(PRICE, "price_mean", "price_std")
    )


def reject_anomalous_prices(
    sales: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Verdict:
    """Reject prices that are at or below the price floor, or are z-score outliers for their flat type and town.

    Statistics are computed once and include the outliers. Without a usable standard deviation only the
    price floor applies. Null prices pass.
    """
    is_anomalous = exceeds_threshold(F.abs("price_zscore"), policy.max_deviations) | (
        F.col(PRICE) <= policy.price_floor
    )
    verdict = Verdict.rejecting(with_price_zscore(sales), is_anomalous, ANOMALOUS_PRICE)
    return verdict.without("price_mean", "price_std", "price_zscore")
