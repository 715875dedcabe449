"""Detect and remove benchmark passages in training documents.

The normalised benchmark items are compiled into a suffix automaton and broadcast, so documents are matched map-side
without a shuffle. A benchmark too large for one automaton is partitioned by size and matched one part at a time, with
the same result. Only the intermediate matches are staged, and a single join attaches them to the documents.
"""

import math
import re
from dataclasses import dataclass
from functools import partial

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.arrays import make_struct_udf
from gatehouse.llm.columns import (
    pack_rows,
    unpack_rows,
    utf8_bytes,
    with_fields,
    unpack_with_text,
    replace_spans,
)
from gatehouse.llm.suffix_automaton import SuffixAutomaton
from gatehouse.operators.columns import union_tables
from gatehouse.runtime.scratch import stage, stage_with_cleanup

# Lowercases A to Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_OVERLAP_FIELDS = {
    "n_words": "long",
    "n_hit": "long",
    "longest_match": "long",
    "item_ids": "array<string>",
    "spans": "array<struct<start: int, end: int, start_word: int, end_word: int>>",
}
_OVERLAP_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _OVERLAP_FIELDS.items()
)


@dataclass(frozen=True)
class OverlapLimits:
    """Thresholds and size limits for benchmark overlap detection.

    Attributes:
        window: Number of consecutive words of an item required for a hit. A shorter item must match in full.
        coverage_percent: A document with at least this percentage of its words in hits is contaminated.
        automaton_bytes: Bytes of item text per automaton. The automaton uses about 80 times as much memory per task.
    """

    window: int = 13
    coverage_percent: float = 5
    automaton_bytes: int = 2 * 1024**2


def find_overlap(
    docs: DataFrame, items: DataFrame, limits: OverlapLimits = OverlapLimits()
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark ``items`` (``item_id``, ``text``).

    The new columns are ``n_words``, ``n_hit`` (words covered by a matching window), ``longest_match`` in words,
    ``item_ids`` (distinct, sorted as strings), the maximal hit ``spans`` in code points and in words, and
    ``contaminated``.

    Each row is evaluated independently on its full text, so null and duplicate ids have no effect. A null or empty text
    has no words and is clean. Items without words are ignored, and a null ``item_id`` is reported as the empty string.
    If there are no items, all documents are clean.
    """
    rows = pack_rows(docs).withColumn("text", F.col("row.text"))
    prior_overlap = None
    *other_parts, last_part = _partition_items(items, limits)
    if other_parts:
        # The digest alone is a sufficient join key. Including the id spreads duplicate texts across tasks to avoid skew.
        rows = rows.withColumn(
            "key",
            F.struct(
                "row.doc_id", F.unhex(F.sha2(utf8_bytes("text"), 256)).alias("digest")
            ),
        )
        overlap_by_key = stage_with_cleanup(
            docs.sparkSession,
            partial(_compute_overlap_by_key, rows.drop("row"), other_parts, limits),
        )
        rows = rows.join(overlap_by_key, "key", "left")
        prior_overlap = F.col("earlier")
    annotated = with_fields(
        rows, _compute_overlap(_broadcast_automaton(last_part, limits), prior_overlap)
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        F.col("n_hit") * 100 >= F.col("n_words") * limits.coverage_percent
    )
    return unpack_rows(
        annotated.withColumn("contaminated", is_contaminated),
        *_OVERLAP_FIELDS,
        "contaminated",
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, limits: OverlapLimits = OverlapLimits()
) -> DataFrame:
    """Drop contaminated documents and remove the hit spans from the rest, leaving other content unchanged."""
    annotated = find_overlap(
        docs.select(F.struct("*").alias("doc"), "doc_id", "text"), items, limits
    )
    uncontaminated = annotated.filter(~F.col("contaminated"))
    text = F.when(
        F.col("n_hit") > 0, replace_spans(F.col("text"), F.col("spans"))
    ).otherwise(F.col("text"))
    return unpack_with_text(uncontaminated.withColumnRenamed("doc", "row"), text)


def _partition_items(items: DataFrame, limits: OverlapLimits) -> list[DataFrame]:
    """Hash-partition the items into one or more parts, each with up to about ``limits.automaton_bytes`` of text."""
    items = items.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"),
        utf8_bytes("text").alias("text"),
    )
    num_parts = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.length("text"))).first()[0] or 0)
            / limits.automaton_bytes
        ),
    )
    return [
        items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(num_parts)) == index)
        for index in range(num_parts)
    ]


def _broadcast_automaton(part: DataFrame, limits: OverlapLimits) -> Broadcast:
    tokenized = [
        (item_id, bytes(text).translate(_NORMALIZATION_TABLE).split())
        for item_id, text in part.distinct().collect()
    ]
    return part.sparkSession.sparkContext.broadcast(
        tuple(SuffixAutomaton.of(tokenized, limits.window))
    )


def _compute_overlap_by_key(
    texts: DataFrame, parts: list[DataFrame], limits: OverlapLimits
) -> DataFrame:
    """Aggregate each key's overlap across ``parts`` into ``earlier``, keeping one automaton in memory at a time."""
    part_results = []
    for part in parts:
        automaton = _broadcast_automaton(part, limits)
        part_results.append(
            stage(
                with_fields(texts, _compute_overlap(automaton)).drop(
                    "text", "n_words", "n_hit"
                )
            )
        )
        automaton.destroy()
    # Duplicate rows have identical matches, so each set holds at most one value per part.
    array_aggs = [
        F.flatten(F.collect_set(name)).alias(name) for name in ("item_ids", "spans")
    ]
    combined_overlap = F.struct(
        F.max("longest_match").alias("longest_match"), *array_aggs
    )
    return (
        union_tables(part_results).groupBy("key").agg(combined_overlap.alias("earlier"))
    )


def _compute_overlap(
    automaton: Broadcast, prior_overlap: Column | None = None
) -> Column:
    """Match the ``text`` column against one automaton and merge the result with any ``prior_overlap``."""
    if prior_overlap is None:
        prior_overlap = F.lit(None).cast(f"struct<{_OVERLAP_SCHEMA}>")

    def match_text(text: bytes, prior: dict | None) -> tuple:
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        longest, occurrences, item_ids = SuffixAutomaton(*automaton.value).match(words)
        if prior:
            longest = max(longest, prior["longest_match"])
            occurrences += [
                (span["start_word"], span["end_word"]) for span in prior["spans"]
            ]
            item_ids.update(prior["item_ids"])
        hits = _merge_intervals(occurrences)
        return (
            len(words),
            sum(end - start for start, end in hits),
            longest,
            sorted(item_ids),
            _locate_hits(hits, normalized),
        )

    return make_struct_udf(match_text, _OVERLAP_SCHEMA)(
        utf8_bytes("text"), prior_overlap
    )


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _locate_hits(
    hits: list[list[int]], normalized: bytes
) -> list[tuple[int, int, int, int]]:
    word_spans = (
        [
            word.span()
            for word in re.finditer("[^ ]+", normalized.decode(errors="replace"))
        ]
        if hits
        else []
    )
    return [
        (word_spans[start][0], word_spans[end - 1][1], start, end)
        for start, end in hits
    ]
