"""Detect skewed (hot) keys so that only those need to be salted across multiple tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.names import column
from gatehouse.operators.columns import with_columns_evaluated_once

# A high bucket count limits how many normal keys collide with a hot key.
BUCKETS_PER_PARTITION = 256
MAX_BUCKETS = 65_536

# The skew threshold is a quarter of an average shuffle partition, but at least four average buckets and 1,000 rows.
SHARES_PER_PARTITION = 4
MIN_BUCKETS_PER_SHARE = 4
MIN_HOT_ROWS = 1_000

# Hot keys only affect the execution plan, so sampling one in this many rows is enough to detect them.
SAMPLE_STEP = 16

_HOT = "__hot"


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets whose row count exceeds the skew threshold. Falsy if there are none.

    Attributes:
        bucket: Expression that maps a row's key to its hash bucket.
        pieces: Number of salt values for each hot bucket, largest bucket first.
    """

    bucket: Column
    pieces: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        """Return whether a row's key falls in a hot bucket."""
        return self.bucket.isin(*self.pieces)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with normal keys and rows with hot keys."""
        if not self:
            return df, df.filter(F.lit(False))
        flagged_df = with_columns_evaluated_once(df, **{_HOT: self.is_hot()})
        return flagged_df.filter(~F.col(_HOT)).drop(_HOT), flagged_df.filter(
            F.col(_HOT)
        ).drop(_HOT)

    def piece_count(self) -> Column:
        """Return the number of salt values for a row's key, or 1 if it is not hot."""
        salt_counts = F.map_from_arrays(
            F.lit(list(self.pieces)), F.lit(list(self.pieces.values()))
        )
        return F.when(self.is_hot(), salt_counts[self.bucket]).otherwise(1)

    def salt(self, df: DataFrame) -> Column:
        """Return a deterministic salt for each row.

        The salt hashes the row's values and its input partition ID, which also spreads exact duplicates.
        It does not depend on row order or randomness, so a retried task assigns the same salts.
        """
        return F.pmod(
            F.hash(F.spark_partition_id(), *map(column, df.columns)), self.piece_count()
        )


def hash_key(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns.

    Placing it before the key columns also speeds up windows and sort-based aggregations, because Spark
    only compares full rows when the first sort column ties.
    """
    return F.xxhash64(*map(column, keys))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys by counting sampled rows per hash bucket of ``keys``.

    Counts are aggregated map-side, and at most ``MAX_BUCKETS`` rows are collected regardless of input size.
    """
    num_partitions = get_shuffle_partitions(df)
    num_buckets = min(num_partitions * BUCKETS_PER_PARTITION, MAX_BUCKETS)
    bucket = F.pmod(hash_key(keys), F.lit(num_buckets)).cast("int")
    estimates_df = (
        df.sample(1 / SAMPLE_STEP, seed=0)
        .groupBy(bucket)
        .agg(F.count("*") * SAMPLE_STEP)
    )
    counts = sorted(estimates_df.collect(), key=lambda row: -row[1])

    num_splits = min(
        num_partitions * SHARES_PER_PARTITION, num_buckets // MIN_BUCKETS_PER_SHARE
    )
    threshold = max(sum(count for _, count in counts) / num_splits, MIN_HOT_ROWS)
    return HotKeys(
        bucket,
        {
            bucket_id: math.ceil(count / threshold)
            for bucket_id, count in counts
            if count > threshold
        },
    )
