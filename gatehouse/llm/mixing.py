"""Mixing sources to target weights, in built-in expressions only.

Each source's documents are put in the order of a hash, and the mix takes words from the front of that order until
the source's budget is met exactly, starting over if the budget exceeds the source. The order is sorted in ranges of
the hash, and a document's place is the total of the earlier ranges plus a running sum within its own, so even the
largest source is spread over all tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.columns import pack_rows, unpack_rows, unpack_with_text, word_count
from gatehouse.llm.running_totals import preceding_sum, add_preceding_sum
from gatehouse.operators.lookup import attach
from gatehouse.operators.skew import get_shuffle_partitions
from gatehouse.runtime.scratch import stage

RANGES_PER_PARTITION = 4

# The place just after the last character of a word.
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# Adds a ``weight`` to a table that has one row per ``source``, with its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], others: float = 0) -> Weighting:
    """Weights by the name of the source."""

    def weigh(sources: DataFrame) -> DataFrame:
        named = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*named, F.lit(float(others))))

    return weigh


def cycling_weights(weights: Sequence[float]) -> Weighting:
    """These weights in turn, over and over, for the sources in order of code points with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        ranked = add_preceding_sum(
            sources, [], [F.col("source").asc_nulls_last()], F.lit(1), "rank"
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("rank") % len(weights)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("rank")

    return weigh


@dataclass(frozen=True)
class MixSettings:
    """What a mix is made of.

    Attributes:
        weighting: The share of each source. A source whose weight is null or not positive is left out.
        volume: The size of the mix as a multiple of the corpus.
        max_epochs: How often a source may be taken. What it can't supply is shared among the others by weight.
        seed: Selects the order of the documents.
    """

    weighting: Weighting
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def allocate_budget(
    docs: DataFrame,
    size: Column,
    recipe: MixSettings,
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add to each document its ``size``, its source's ``source_size`` and ``target``, and what is ``taken`` of it.

    ``taken`` counts repeats, and adds up to the source's target, rounded. At most one document per source is taken
    in part. The order follows from ``identity`` and the seed, so reruns agree however the input is partitioned.

    A null source is a source like any other. A null size is 0, and nothing is taken of an empty document. Rows of
    equal identity stand next to each other, the smaller first, and each counts. Every input row gives one output row.
    """
    key = F.shiftrightunsigned(F.xxhash64(*identity, F.lit(recipe.seed)), 1)
    range_bits = (get_shuffle_partitions(docs) * RANGES_PER_PARTITION).bit_length()
    rows = pack_rows(
        docs,
        source=F.col("source"),
        size=F.coalesce(size.cast("long"), F.lit(0)),
        key=key,
    )
    rows = rows.withColumn("range", F.shiftright("key", 63 - range_bits))

    totals = stage(rows.groupBy("source", "range").agg(F.sum("size").alias("size")))
    targets = _compute_source_targets(
        totals.groupBy("source").agg(F.sum("size").alias("source_size")), recipe
    )
    earlier_ranges = preceding_sum(
        "size", Window.partitionBy("source").orderBy("range")
    )
    offsets = totals.select("source", "range", earlier_ranges.alias("offset"))
    # One key that is never null lets the join and the window share a shuffle.
    cell = F.concat_ws(":", "range", "source")
    cells = (
        attach(offsets, targets, ["source"])
        .withColumn("cell", cell)
        .drop("source", "range")
    )
    rows = rows.withColumn("cell", cell).join(cells, "cell")

    in_range = Window.partitionBy("cell").orderBy(
        "key", "size", *(F.col("row")[name] for name in identity)
    )
    rows = rows.withColumns(
        {
            "ahead": preceding_sum("size", in_range),
            "budget": F.round("target").cast("long"),
        }
    )
    epochs = F.expr("budget div greatest(source_size, 1)")
    left = (
        F.col("budget")
        - epochs * F.col("source_size")
        - F.col("offset")
        - F.col("ahead")
    )
    taken = epochs * F.col("size") + F.least(F.greatest(left, F.lit(0)), "size")
    return unpack_rows(
        rows.withColumn("taken", taken), "size", "source_size", "target", "taken"
    )


def mix(docs: DataFrame, recipe: MixSettings) -> DataFrame:
    """The mixed corpus, measured in words, in the columns of ``docs``: one row for each time a document is taken.

    The one copy per source that meets the budget ends after its last taken word. Documents without words go.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        "source",
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    rows = allocate_budget(
        rows, word_count(F.col("doc.text")), recipe, ("doc_id", "content")
    ).filter(F.col("taken") > 0)
    left = F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    copies = rows.select(F.col("doc").alias("row"), "size", left.alias("left"))
    cut = F.array_join(
        F.slice(F.split("row.text", _WORD_END_PATTERN), 1, F.col("left").cast("int")),
        "",
    )
    return unpack_with_text(
        copies, F.when(F.col("left") >= F.col("size"), F.col("row.text")).otherwise(cut)
    )


def _compute_source_targets(sources: DataFrame, recipe: MixSettings) -> DataFrame:
    """Each source's ``target``. The words per unit of weight rise until no further source reaches its limit."""
    sources = stage(recipe.weighting(sources))
    weight = F.greatest("weight", F.lit(0.0))
    limit = F.col("source_size") * float(recipe.max_epochs)
    level, exhausted = 0.0, None
    while True:
        is_full = (weight > 0) & (weight * level >= limit)
        count, to_share, open_weight = sources.agg(
            F.count_if(is_full),
            F.sum("source_size") * float(recipe.volume)
            - F.sum(F.when(is_full, limit).otherwise(0)),
            F.sum(F.when(~is_full, weight)),
        ).first()
        if count == exhausted or not open_weight:
            return sources.select(
                "source", "source_size", F.least(weight * level, limit).alias("target")
            )
        level = max(level, to_share / open_weight)
        exhausted = count
