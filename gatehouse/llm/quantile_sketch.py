"""A mergeable relative-error quantile sketch stored as a DataFrame (Masson, Rim and Lee, "DDSketch", VLDB 2019).

The sketch counts values in geometrically growing buckets, so building it is a ``groupBy`` with map-side combining,
and merging sketches across groups or days is a sum. Unlike a sampling-based sketch, it returns the same quantiles
regardless of partitioning or task retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
# Smaller values are treated as zero, so values up to one million need at most 2,800 buckets per group.
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the ``count`` per group and ``bucket`` of ``value``, which must be non-negative. Nulls are ignored."""
    bucket = F.ceil(
        F.log(F.greatest(value / MIN_INDEXABLE_VALUE, F.lit(1)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained sketches, or a union of sketches, into one sketch per group of ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one named quantile column per entry in ``probabilities``.

    Each quantile estimates the smallest value whose cumulative fraction of the group reaches the given probability.
    """
    group_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(group_window.orderBy("bucket")) / F.sum("count").over(
        group_window
    )
    bucket_value = F.when(
        F.col("bucket") > 0,
        MIN_INDEXABLE_VALUE
        * F.pow(_BUCKET_GROWTH_FACTOR, "bucket")
        * (1 - RELATIVE_ERROR),
    ).otherwise(0.0)
    quantile_cols = [
        F.min(F.when(F.col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_cols)
    )
