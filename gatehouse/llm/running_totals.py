"""Distributed running totals with a custom ordering, for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatehouse.operators.lookup import attach
from gatehouse.runtime.scratch import stage

_RANGE = "__range"
_AMOUNT = "__amount"
_OFFSET = "__offset"


def add_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows in each row's group.

    Rows are range-partitioned and staged with their partition ID, so task retries can't see different boundaries.
    """
    partitioned_df = df.withColumn(_AMOUNT, amount).repartitionByRange(*keys, *order_by)
    partitioned_df = stage(partitioned_df.withColumn(_RANGE, F.spark_partition_id()))
    totals_df = partitioned_df.groupBy(*keys, _RANGE).agg(F.sum(_AMOUNT).alias(_AMOUNT))
    offsets_df = totals_df.withColumn(
        _OFFSET, preceding_sum(_AMOUNT, Window.partitionBy(*keys).orderBy(_RANGE))
    ).drop(_AMOUNT)
    total = F.col(_OFFSET) + preceding_sum(
        _AMOUNT, Window.partitionBy(*keys, _RANGE).orderBy(*order_by)
    )
    return (
        attach(partitioned_df, offsets_df, [*keys, _RANGE])
        .withColumn(output_col, total)
        .drop(_RANGE, _AMOUNT, _OFFSET)
    )


def preceding_sum(col_name: str, window: WindowSpec) -> Column:
    """Return a column's running total, excluding the current row. Each window partition must fit in one task."""
    return F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(col_name)
