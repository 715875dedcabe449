"""Exact substring deduplication: use suffix arrays to remove long substrings found in an earlier document.

A corpus-wide suffix array would not fit in one task, so suffixes are partitioned into blocks such that those
starting with the same window always share a block:

1. Each task reads its documents, resolves local duplicates and shuffles the anchors of the remaining windows.
2. A window whose anchor occurs in no other row cannot be a duplicate. The rest are routed to the block of one row
   with that anchor, so a copied passage stays contiguous and lands in the same block as its original.
3. Each block is suffix-sorted one bucket at a time using a difference cover, which makes duplicates adjacent.

Hashes are used only for partitioning. Removal always requires an exact byte match.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.arrays import changes, chunked, groups, iter_rows, mix64
from gatehouse.llm.columns import (
    pack_rows,
    row_key,
    unpack_rows,
    utf8_bytes,
    replace_spans,
)
from gatehouse.llm.passages import WINDOW_RUN_DTYPE, Passage, PassageBatch
from gatehouse.runtime.scratch import stage, stage_with_cleanup

# An anchor is hot if seen at least CROWDED_IN_SAMPLE times in a 1-in-SAMPLE_STEP row sample. Only affects partitioning.
SAMPLE_STEP = 64
CROWDED_IN_SAMPLE = 32
MAX_CROWDED_ANCHORS = 2**20

# Number of blocks of text whose anchors are matched in one bucket.
BLOCKS_PER_BUCKET = 4
# Block IDs are derived from row keys, with one ID per this many bytes of the row.
BYTES_PER_BLOCK_NAME = 2048

_PACKS = "bucket long, runs binary, spans binary"
_SPAN = np.dtype([("doc_id", "<i8"), ("key", "<i8"), ("start", "<i8"), ("end", "<i8")])
_SPANS = "doc_id long, key long, start long, end long"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Match length and block size settings for substring deduplication.

    Attributes:
        min_bytes: Minimum length of a duplicate substring to remove. Must be at least 16.
        block_bytes: Bytes of text a task suffix-sorts at a time. Sorting uses about 50 times as much memory.
    """

    min_bytes: int = 50
    block_bytes: int = 2 * 1024**2

    def __post_init__(self):
        if self.min_bytes < 16:
            raise ValueError("min_bytes must be at least 16")


def deduplicate_substrings(
    docs_df: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller ``doc_id``.

    Adds ``removed``, the maximal removed spans of the UTF-8 text (``start``, exclusive ``end``), and ``kept_bytes``,
    which is binary because a span may end inside a character. Matches are computed on the original input and never
    cross document boundaries.

    Null text is treated as empty, and long text is never truncated. Rows with the same ``doc_id`` are not deduplicated
    against each other, and each is evaluated on its own text. Rows with a null ``doc_id`` are excluded from matching
    and keep their full text. Each input row produces one output row.

    Pass a materialised table, not the result of a shuffle: a retried task must read its rows in the same order.
    """
    df = pack_rows(docs_df, doc_id=F.col("doc_id").cast("long"), key=row_key())
    texts_df = df.withColumn("text", F.col("row.text")).select(
        "doc_id", "key", utf8_bytes("text").alias("data")
    )
    texts_df = texts_df.filter(
        F.col("doc_id").isNotNull() & (F.length("data") >= settings.min_bytes)
    )
    spans_df = stage_with_cleanup(
        docs_df.sparkSession,
        lambda: _merge_spans(_find_duplicate_spans(texts_df, settings)),
    )

    df = df.join(spans_df, ["doc_id", "key"], "left").withColumn(
        "text", F.col("row.text")
    )
    df = df.withColumns(
        {"removed": F.coalesce("removed", F.array()), "data": utf8_bytes("text")}
    )
    kept_bytes = replace_spans(F.col("data"), F.col("removed")).cast("binary")
    return unpack_rows(df.withColumn("kept_bytes", kept_bytes), "removed", "kept_bytes")


def _find_duplicate_spans(
    texts_df: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    total_bytes = texts_df.agg(F.sum(F.length("data"))).first()[0] or 1
    num_buckets = math.ceil(total_bytes / (settings.block_bytes * BLOCKS_PER_BUCKET))
    hot_anchors = texts_df.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(texts_df, settings)
    )

    anchors_df = texts_df.mapInArrow(
        partial(_pack_anchors, settings, hot_anchors, num_buckets), _PACKS
    )
    shared_runs_df = anchors_df.groupBy("bucket").applyInArrow(
        lambda packed: _assign_blocks(packed, num_buckets), _PACKS
    )
    spans_df = stage(
        shared_runs_df.groupBy("bucket").applyInArrow(
            _merge_runs, f"{_SPANS}, block long"
        )
    )
    confirmed_df = spans_df.filter(F.col("block").isNull())
    candidates_df = spans_df.filter(F.col("block").isNotNull())

    ranges_df = candidates_df.groupBy("key").agg(
        *(F.collect_list(name).alias(name) for name in ("block", "start", "end"))
    )
    passages_df = (
        texts_df.join(ranges_df, "key")
        .select("doc_id", "key", "data", "block", "start", "end")
        .mapInArrow(
            partial(_extract_passages, settings),
            "block long, doc_id long, key long, offset long, data binary",
        )
    )
    blocks_df = passages_df.repartition("block").sortWithinPartitions("block", "doc_id")
    return blocks_df.mapInArrow(
        partial(_find_block_duplicates, settings), _SPANS
    ).unionByName(confirmed_df.drop("block"))


def _find_hot_anchors(
    texts_df: DataFrame, settings: SubstringDedupSettings
) -> np.ndarray:
    def extract_anchors(batches: Batches) -> Batches:
        for passages in _read(batches, settings):
            yield pa.record_batch(
                {"anchor": passages.settle(np.empty(0, np.int64))[1]["tag"]}
            )

    sample_df = texts_df.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_STEP)) == 0)
    counts_df = (
        sample_df.mapInArrow(extract_anchors, "anchor long").groupBy("anchor").count()
    )
    hot_anchors_df = (
        counts_df.filter(F.col("count") >= CROWDED_IN_SAMPLE)
        .orderBy(F.desc("count"))
        .limit(MAX_CROWDED_ANCHORS)
    )
    return np.sort(hot_anchors_df.toArrow()["anchor"].to_numpy())


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each row's overlapping and adjacent spans into the sorted array ``removed``."""
    window = Window.partitionBy("doc_id", "key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    numbered_df = spans.withColumn("after_gap", F.col("start") > prev_max_end)
    numbered_df = numbered_df.withColumn("number", F.count_if("after_gap").over(window))
    span = F.struct(
        F.min("start").cast("int").alias("start"), F.max("end").cast("int").alias("end")
    )
    merged_df = numbered_df.groupBy("doc_id", "key", "number").agg(span.alias("span"))
    return merged_df.groupBy("doc_id", "key").agg(
        F.sort_array(F.collect_list("span")).alias("removed")
    )


def _read(batches: Batches, settings: SubstringDedupSettings) -> Iterator[PassageBatch]:
    """Read a task's texts in block-sized batches. Long texts are split with overlap so each window fits in one passage."""
    max_passage_bytes = settings.block_bytes + settings.min_bytes - 1
    passages = (
        Passage(0, doc_id, key, offset, data[offset : offset + max_passage_bytes])
        for doc_id, key, data in iter_rows(batches)
        for offset in range(0, len(data) - settings.min_bytes + 1, settings.block_bytes)
    )
    return (
        PassageBatch(chunk, settings.min_bytes)
        for chunk in _distinct_chunks(passages, settings)
    )


def _pack_anchors(
    settings: SubstringDedupSettings,
    crowded: Broadcast,
    num_buckets: int,
    batches: Batches,
) -> Batches:
    for passages in _read(batches, settings):
        spans, runs = passages.settle(crowded.value)
        yield from _pack_runs_and_spans(
            runs, "tag", np.rec.fromarrays(list(spans.values()), _SPAN), num_buckets
        ).to_batches()


def _assign_blocks(packed: pa.Table, num_buckets: int) -> pa.Table:
    """Keep runs whose anchor occurs in multiple rows and tag them with a block ID based on the smallest row key."""
    runs = _unpack_records(packed["runs"], WINDOW_RUN_DTYPE)
    runs = runs.take(np.argsort(runs["tag"]))
    starts, sizes = groups(changes(runs["tag"]))
    min_keys, max_keys = (
        ufunc.reduceat(runs["key"], starts) for ufunc in (np.minimum, np.maximum)
    )
    offsets = np.maximum.reduceat(
        np.where(runs["key"] == np.repeat(min_keys, sizes), runs["start"], 0), starts
    )
    runs["tag"] = np.repeat(min_keys + offsets // BYTES_PER_BLOCK_NAME, sizes)
    return _pack_runs_and_spans(
        runs[np.repeat(min_keys < max_keys, sizes)],
        "key",
        _unpack_records(packed["spans"], _SPAN),
        num_buckets,
    )


def _merge_runs(packed: pa.Table) -> pa.Table:
    """Merge adjacent runs of the same row and block into window ranges. Confirmed spans pass through with a null block."""
    runs = _unpack_records(packed["runs"], WINDOW_RUN_DTYPE)
    confirmed = _unpack_records(packed["spans"], _SPAN)
    runs = runs.take(np.lexsort((runs["start"], runs["key"])))
    is_contiguous = runs["start"] == np.roll(runs["start"] + runs["count"], 1)
    starts, sizes = groups(changes(runs["key"]) | changes(runs["tag"]) | ~is_contiguous)
    first_runs = runs[starts]
    ends = (runs["start"] + runs["count"])[starts + sizes - 1]
    candidates = {
        "key": first_runs["key"],
        "start": first_runs["start"],
        "end": ends,
        "block": first_runs["tag"],
    }
    tables = [
        pa.table({name: confirmed[name] for name in _SPAN.names}),
        pa.table(candidates),
    ]
    return pa.concat_tables(tables, promote_options="permissive")


def _extract_passages(settings: SubstringDedupSettings, batches: Batches) -> Batches:
    passages = (
        Passage(block, doc_id, key, start, data[start : end + settings.min_bytes - 1])
        for doc_id, key, data, *ranges in iter_rows(batches)
        for block, start, end in zip(*ranges)
        if start + settings.min_bytes <= len(data)
    )
    for chunk in _distinct_chunks(passages, settings):
        yield pa.record_batch(
            [pa.array(values) for values in zip(*chunk)], Passage._fields
        )


def _find_block_duplicates(
    settings: SubstringDedupSettings, batches: Batches
) -> Batches:
    """Find duplicate spans in passages sorted by block and ``doc_id``.

    When a block spans multiple chunks, only first occurrences are carried over to the next chunk.
    """
    carryover = []
    for chunk in _distinct_chunks(map(Passage._make, iter_rows(batches)), settings):
        chunk = [
            passage for passage in carryover if passage.block == chunk[0].block
        ] + chunk
        passages = PassageBatch(chunk, settings.min_bytes)
        is_duplicate = passages.repeats()
        yield pa.record_batch(passages.spans(is_duplicate))
        in_last_block = np.repeat(
            [passage.block == chunk[-1].block for passage in chunk], passages.sizes
        )
        carryover = passages.cut(in_last_block & passages.is_window & ~is_duplicate)


def _distinct_chunks(
    passages: Iterable[Passage], settings: SubstringDedupSettings
) -> Iterator[list[Passage]]:
    for chunk in chunked(
        passages, settings.block_bytes, lambda passage: len(passage.data)
    ):
        yield list(dict.fromkeys(chunk))


def _pack_runs_and_spans(
    window_runs: np.ndarray, bucket_by: str, spans: np.ndarray, num_buckets: int
) -> pa.Table:
    """Pack runs and confirmed spans into one binary value each per bucket to avoid Spark's per-row overhead."""
    tables = [
        _pack_records(window_runs, bucket_by, num_buckets, "runs"),
        _pack_records(spans, "key", num_buckets, "spans"),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _pack_records(
    records: np.ndarray, bucket_by: str, num_buckets: int, name: str
) -> pa.Table:
    bucket_ids = (mix64(records[bucket_by].astype(np.uint64)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts, _ = groups(changes(bucket_ids[order]))
    offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.take(order).tobytes())]
    values = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.table(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), name: values}
    )


def _unpack_records(values: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(values.drop_null().to_pylist()), dtype)
