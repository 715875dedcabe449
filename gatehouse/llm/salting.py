"""Salted joins that add group aggregates to skewed data, where one key may account for a third of all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each salt uses one bit of a 64-bit mask. Adaptive query execution splits partitions that are still too large.
NUM_SALTS = 64

_SALT_COLUMN = "__piece"


def add_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None
) -> DataFrame:
    """Add group aggregates to each row, keeping only groups that satisfy ``having``. Rows with a null key are dropped.

    Aggregates are combined map-side and joined back using a salt hashed from ``salt_by``. They are replicated only
    to the salts present in each group, so small groups add no overhead and no extra pass is needed to detect skew.
    """
    salted_df = df.withColumn(_SALT_COLUMN, F.pmod(F.hash(salt_by), F.lit(NUM_SALTS)))
    salt_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col(_SALT_COLUMN))
    ).alias(_SALT_COLUMN)
    agg_df = (
        salted_df.groupBy(key)
        .agg(*aggregates, salt_mask)
        .filter(F.lit(True) if having is None else having)
    )
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
        lambda salt: F.getbit(_SALT_COLUMN, salt) == 1,
    )
    return salted_df.join(
        agg_df.withColumn(_SALT_COLUMN, F.explode(salts)), [key, _SALT_COLUMN]
    ).drop(_SALT_COLUMN)
