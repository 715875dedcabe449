"""Shard assignment using Maglev consistent hashing (Eisenbud et al., "Maglev", NSDI 2016).

Each shard's ID determines a permutation of the slots in a prime-sized lookup table. Shards fill the table round-robin,
each taking the next free slot in its permutation. Slot counts differ by at most one, and adding or removing a shard
moves few rows between the others. The table depends only on the shards, not on the data. It is broadcast, so
assigning a row takes one hash and one lookup using built-in expressions, without a shuffle.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.names import column
from gatehouse.llm.columns import pack_rows, unpack_rows

TABLE_SIZE = 65_537
# Keeps the broadcast below about 50 MB while allowing 100 slots per shard for 20,000 shards.
MAX_TABLE_SIZE = 2**21


def build_lookup_table(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table. ``size`` must be prime and stay fixed when shards are added or removed."""
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime of at most {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(shards) <= size:
        raise ValueError(
            f"a table of {size} slots takes 1 to {size} shards, not {len(shards)}"
        )

    table = [None] * size
    for shard, permutation in islice(
        cycle([(shard, _slot_permutation(shard, size)) for shard in shards]), size
    ):
        table[next(slot for slot in permutation if table[slot] is None)] = shard
    return table


def assign_shards(
    df: DataFrame,
    shards: Sequence[int],
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, assigning each row to one of the IDs in ``shards``.

    Assignment depends only on ``keys``: duplicate rows share a shard, as do rows whose keys are all null. Text
    columns are ignored unless they are keys. Each input row produces one output row.
    """
    shard_by_slot = F.split(
        F.lit(",".join(map(str, build_lookup_table(shards, table_size)))), ","
    ).cast("array<int>")
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_by_slot).alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(*map(column, keys)), F.lit(table_size)).cast("int")
    return unpack_rows(
        pack_rows(df, slot=slot).join(F.broadcast(lookup_df), "slot", "left"),
        "slot",
        "shard",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new directory as Parquet, partitioned by shard. Large shards span multiple files."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Iterate over all slots using the shard's offset and stride. A prime size makes any stride a permutation."""
    offset, stride = divmod(
        int.from_bytes(hashlib.sha256(str(shard).encode()).digest()), size - 1
    )
    return ((offset % size + i * (stride + 1)) % size for i in range(size))
