"""Estimate sale prices from recent sales of similar flats on the same street."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.months import month_number
from gatehouse.functions.text import normalize_string
from gatehouse.operators.lookup import attach
from gatehouse.operators.skew import hash_key
from gatehouse.schema import AREA, PRICE

MARKET_KEY = ("town", "flat_type", "street_name")

_TOTAL_COLUMNS = ("comparable_count", "comparable_total")


def value_by_comparables(
    sales: DataFrame, lookback_months: int = 6, area_tolerance: int = 10
) -> DataFrame:
    """Estimate each plausible sale's price as its area times the mean unit price of its comparables.

    Comparables have the same town, flat type and street, were sold in the preceding ``lookback_months`` months,
    and are within ``area_tolerance`` whole square metres. To avoid a pairwise self-join, sales are pre-aggregated
    by floored area and target month, then summed over an area range window per street and month. The plausible
    area range bounds each window partition, so even a heavily skewed street is spread across many tasks.
    """
    keyed_sales = sales.select(
        "record_id",
        PRICE,
        AREA,
        "unit_price",
        "town",
        "flat_type",
        normalize_string("street_name").alias("street_name"),
        month_number("month").alias("month_number"),
        F.floor(AREA).alias("whole_area"),
    )
    bucket_keys = [*MARKET_KEY, "month_number", "whole_area"]
    buckets = (
        keyed_sales.filter(F.col("street_name").isNotNull())
        .groupBy(*bucket_keys)
        .agg(
            F.count("*").alias("comparable_count"),
            F.sum("unit_price").alias("comparable_total"),
        )
    )

    # Each bucket contributes to the following months. Its own month (offset 0) is only a placeholder for the result.
    exploded = buckets.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(lookback_months)))
    )
    is_sale_month = F.col("ahead") == 0
    lookback_sums = [
        F.sum(F.when(~is_sale_month, F.col(name))).alias(name)
        for name in _TOTAL_COLUMNS
    ]
    partition_keys = [*MARKET_KEY, "month_number"]
    totals = (
        exploded.withColumn("month_number", F.col("month_number") + F.col("ahead"))
        .withColumn("target_hash", hash_key(partition_keys))
        .repartition("target_hash")
        .groupBy("target_hash", *bucket_keys)
        .agg(F.bool_or(is_sale_month).alias("has_sales"), *lookback_sums)
    )
    area_window = Window.partitionBy("target_hash", *partition_keys).orderBy(
        "whole_area"
    )
    tolerance_window = area_window.rangeBetween(-area_tolerance, area_tolerance)
    comparable_totals = (
        totals.select(
            *bucket_keys,
            "has_sales",
            *(F.sum(name).over(tolerance_window).alias(name) for name in _TOTAL_COLUMNS)
        )
        .filter(F.col("has_sales") & F.col("comparable_count").isNotNull())
        .drop("has_sales")
    )

    estimate = F.col(AREA) * (F.col("comparable_total") / F.col("comparable_count"))
    return attach(
        keyed_sales.drop("unit_price"), comparable_totals, bucket_keys
    ).select(
        "record_id",
        F.coalesce("comparable_count", F.lit(0)).alias("comparable_count"),
        estimate.alias("estimated_price"),
        (F.col(PRICE) / estimate).alias("price_ratio"),
    )
