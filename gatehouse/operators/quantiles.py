"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This
module builds a histogram with log-scale buckets instead. Cumulative counts
identify the buckets containing the target ranks, and only those are refined,
down to individual values. Counts are aggregated map-side, and no step sorts more
than a few million of them per group, regardless of the data distribution.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.operators.lookup import Lookup

# Buckets per power of two. A coarse bucket spans 2**21 fine buckets, and a fine bucket about as many doubles.
BAND_RESOLUTIONS = (2**10, 2**31)

# Buckets with at most this many values are sorted directly, without further refinement.
DIRECT_ORDERING_LIMIT = 2**21

# log2 of the smallest double is -1074, so this offset ensures the log-scaled value keeps its original sign.
_EXPONENT_SHIFT = 1100


def compute_exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
    max_distinct_values: int | None = None,
) -> DataFrame:
    """Return one row per group with non-null values, with a column per entry in ``quantiles`` (name to probability).

    Quantile p is linearly interpolated at position p(n - 1) of the sorted values, which must be finite
    or null. ``weight`` names a frequency weight column. ``rows`` is scanned two or three times, or only once if
    ``max_distinct_values``, a known upper bound on any group's distinct count, is small enough to sort directly.
    """
    frequency = F.col(weight) if weight else F.lit(1)
    values_df = rows.filter(F.col(value_col).isNotNull()).select(
        *keys, F.col(value_col).alias("value"), frequency.alias("n")
    )
    positions = {
        name: (F.col("total") - 1) * probability
        for name, probability in quantiles.items()
    }
    has_target_rank = F.lit(False)
    for position in positions.values():
        has_target_rank |= _contains_rank(F.floor(position)) | _contains_rank(
            F.ceil(position)
        )

    candidates_df = values_df
    can_sort_directly = (
        max_distinct_values is not None and max_distinct_values <= DIRECT_ORDERING_LIMIT
    )
    for resolution in () if can_sort_directly else BAND_RESOLUTIONS:
        bucket = _bucket_index(F.col("value"), resolution)
        target_buckets = Lookup(
            _compute_cumulative_counts(candidates_df, keys, bucket)
            .filter(has_target_rank)
            .withColumnRenamed("n", "size"),
            [*keys, "band"],
        )
        candidates_df = target_buckets.attach(
            values_df.withColumn("band", bucket), "inner"
        )
        if target_buckets.table.filter(F.col("size") > DIRECT_ORDERING_LIMIT).isEmpty():
            break

    ranked_df = _compute_cumulative_counts(candidates_df, keys, F.col("value")).filter(
        has_target_rank
    )
    return ranked_df.groupBy(*keys).agg(
        *(_interpolate(position).alias(name) for name, position in positions.items())
    )


def _bucket_index(value: Column, resolution: int) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``."""
    log_value = F.when(value == 0, 0.0).otherwise(
        F.signum(value) * (F.log2(F.abs(value)) + _EXPONENT_SHIFT)
    )
    return F.floor(log_value * resolution)


def _compute_cumulative_counts(
    candidates_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """For each group, count the values in each bucket (``n``), in lower buckets (``below``) and overall (``total``)."""
    is_refinement = "below" in candidates_df.columns
    parent_keys = [*keys, "total", "below"] if is_refinement else list(keys)
    bucket_counts = candidates_df.groupBy(*parent_keys, bucket.alias("band")).agg(
        F.sum("n").alias("n")
    )
    parent_window = Window.partitionBy(*parent_keys)
    preceding_count = F.sum("n").over(parent_window.orderBy("band")) - F.col("n")
    if is_refinement:
        return bucket_counts.withColumn("below", F.col("below") + preceding_count)
    return bucket_counts.withColumns(
        {"below": preceding_count, "total": F.sum("n").over(parent_window)}
    )


def _contains_rank(rank: Column) -> Column:
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("n"))


def _interpolate(position: Column) -> Column:
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("band")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("band")))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
