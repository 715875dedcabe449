"""Global sorting and row numbering for tables that are too large for a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.names import column
from gatehouse.operators.skew import get_shuffle_partitions
from gatehouse.runtime.actions import create_small_dataframe
from gatehouse.runtime.scratch import checkpoint_partitions

PUBLICATION_ORDER = ("month", "town", "block")

# Spark numbers part files with five digits. With more partitions their names would no longer sort in row order.
MAX_SORTED_PARTITIONS = 100_000

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_BITS = 33
_PARTITION = "__partition"
_PARTITION_OFFSET = "__rows_before"


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last. Strings sort by code point."""
    return [column(name).asc_nulls_last() for name in columns]


def sort_and_checkpoint(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort into range partitions and checkpoint them, so that all downstream outputs reuse the same sort.

    End ``order`` with a unique column so the range partitioner can split skewed values across partitions.
    """
    if get_shuffle_partitions(df) > MAX_SORTED_PARTITIONS:
        return checkpoint_partitions(
            df.repartitionByRange(MAX_SORTED_PARTITIONS, *order).sortWithinPartitions(
                *order
            )
        )
    return checkpoint_partitions(df.orderBy(*order))


def with_global_row_number(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a :func:`sort_and_checkpoint` result without reshuffling it.

    Only one count per partition is collected and broadcast, so at most ``MAX_SORTED_PARTITIONS`` values.
    """
    partitioned_df = sorted_df.withColumn(_PARTITION, F.spark_partition_id())
    row_counts = dict(sorted(partitioned_df.groupBy(_PARTITION).count().collect()))
    offsets = zip(row_counts, accumulate(row_counts.values(), initial=0))
    offsets_df = create_small_dataframe(
        sorted_df.sparkSession, offsets, f"{_PARTITION} int, {_PARTITION_OFFSET} long"
    )
    return (
        partitioned_df.withColumn(
            output_col, F.monotonically_increasing_id() % (1 << _ROW_BITS) + 1
        )
        .join(F.broadcast(offsets_df), _PARTITION, "left")
        .withColumn(output_col, F.col(output_col) + F.col(_PARTITION_OFFSET))
        .drop(_PARTITION, _PARTITION_OFFSET)
    )


def head(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order, numbered from 1 in ``place``. Each task keeps only ``n`` rows."""
    return _with_row_number(df.orderBy(*ascending(columns)).limit(n), columns)


def tail(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Return the last ``n`` rows in ascending order, with their 1-based position in the result as ``place``."""
    return _with_row_number(
        df.orderBy(*(column(name).desc_nulls_first() for name in columns)).limit(n),
        columns,
    )


def _with_row_number(limited_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort and number the rows of a small DataFrame produced by ``limit``."""
    sort_key = [
        part for name in columns for part in (column(name).isNull(), column(name))
    ]
    array_df = limited_df.agg(
        F.array_sort(
            F.collect_list(F.struct(F.struct(*sort_key), F.struct("*").alias("row")))
        ).alias("a")
    )
    return array_df.select(F.posexplode("a")).select(
        (F.col("pos") + 1).alias("place"), "col.row.*"
    )
