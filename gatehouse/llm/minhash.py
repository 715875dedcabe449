"""Detect near-duplicate documents using MinHash with LSH banding (Broder, 1997).

1. A single pass computes each document's MinHash values by applying many universal hash functions to its word
   shingles. Documents with identical word sequences are deduplicated up front.
2. Documents that match on an entire band share a bucket. Each is compared with the bucket's hub, the member with the
   smallest ``doc_id``: first by signature, then on the full shingle sets. This takes one comparison per member rather
   than per pair, and connects a duplicate cluster of any size.
3. Members of a hub's buckets that are still in different components are compared in tiles of bounded size, so no edge
   is missed because the hub is dissimilar to them. A tile emits only edges that merge two components.

The cost of step 3 is the number of members outside a hub's largest component times its total number of members.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    chunked,
    make_struct_udf,
    iter_rows,
    mix64,
)
from gatehouse.llm.columns import pack_rows, row_key, unpack_rows, utf8_bytes
from gatehouse.llm.salting import add_group_aggregates
from gatehouse.llm.star_components import find_connected_components
from gatehouse.operators.lookup import attach
from gatehouse.operators.skew import get_shuffle_partitions
from gatehouse.runtime.scratch import stage, stage_with_cleanup

# Approximate size of a tile's in-memory build side and the fixed overhead per document, both in shingles.
TILE_SHINGLES = 400_000
DOCUMENT_SHINGLES = 200
# Size of a tile's streamed side relative to its build side.
STREAMED_PER_HELD = 2

# A pair is pruned if its signature agreement is more than this many standard deviations below the threshold.
SIGNATURE_DEVIATIONS = 5.5

_SHINGLES_AT_ONCE = 512
_LINKS_AT_ONCE = 10_000


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter document is a single shingle.
        similarity_percent: Minimum Jaccard similarity of two documents' shingle sets for them to be linked.
        bands, band_size: A pair with similarity ``s`` is missed with probability ``(1 - s**band_size) ** bands``,
            which for the defaults is 3 in a million at the threshold and 2 in a billion at 0.85.
    """

    shingle_words: int = 5
    similarity_percent: float = 80
    bands: int = 42
    band_size: int = 6
    seed: int = 0


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest ``doc_id``) and ``kept`` to each document.

    The full text is split into words on ASCII whitespace, with A to Z lowercased. A text that is null or has no words
    is never linked. Rows with the same ``doc_id`` form one node, which is linked if any of their texts is. A row with a
    null ``doc_id`` is never linked, has a null component and is kept. Every input row produces one output row.
    """
    labels = stage_with_cleanup(
        docs.sparkSession, lambda: _label_components(docs, settings)
    )
    rows = pack_rows(docs, key=row_key(), node=F.col("doc_id").cast("long"))
    rows = rows.join(
        labels, [rows.key == labels.key, rows.node.eqNullSafe(labels.doc_id)]
    )
    rows = rows.withColumn("kept", F.col("node").eqNullSafe(F.col("component_id")))
    return unpack_rows(rows, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, breaking ties by text."""
    labels = stage_with_cleanup(
        docs.sparkSession, lambda: _label_components(docs, settings)
    )
    duplicate_ids = labels.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    canonical = (
        pack_rows(docs, doc_id=F.col("doc_id"))
        .filter(F.col("doc_id").isNotNull())
        .join(duplicate_ids, "doc_id", "anti")
    )
    window = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    deduplicated = canonical.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") == 1
    )
    return unpack_rows(deduplicated).union(docs.filter(F.col("doc_id").isNull()))


def _label_components(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_shingles`` and ``component_id`` for each distinct (id, text) pair."""
    texts = docs.select(
        row_key().alias("key"),
        F.col("doc_id").cast("long"),
        utf8_bytes("text").alias("text"),
    )
    sketches = stage(
        texts.select(
            "key", "doc_id", F.inline(F.array(_minhash_sketch(F.col("text"), settings)))
        )
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    exact_duplicates = stage(
        _link_members_to_hub(valid_sketches.select("digest", "doc_id"), "digest")
    )

    representatives = valid_sketches.join(
        exact_duplicates, ["doc_id", "digest"], "anti"
    )
    members = representatives.select(F.explode("bands").alias("bucket"), "doc_id")
    candidates = stage(
        _link_members_to_hub(members, "bucket").select("hub", "doc_id").distinct()
    )
    candidate_ids = candidates.select(
        F.explode(F.array("hub", "doc_id")).alias("doc_id")
    ).distinct()
    signatures = (
        sketches.join(candidate_ids, "doc_id")
        .select("doc_id", "key", "n_shingles", "signature")
        .distinct()
    )
    candidate_docs = stage(texts.join(signatures, ["doc_id", "key"]))

    hub_edges = _verify_candidate_pairs(
        _build_hub_tiles(candidates), candidate_docs, settings
    )
    hub_components = find_connected_components(
        hub_edges.union(exact_duplicates.select("doc_id", "hub"))
    )
    remaining_edges = _verify_candidate_pairs(
        _build_remaining_tiles(candidates, candidate_docs, hub_components),
        candidate_docs,
        settings,
    )
    components = find_connected_components(hub_components.union(remaining_edges)).toDF(
        "doc_id", "component_id"
    )
    labelled = (
        sketches.select("key", "doc_id", "n_shingles")
        .distinct()
        .join(components, "doc_id", "left")
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _minhash_sketch(text: Column, settings: MinHashSettings) -> Column:
    """Compute a text's distinct shingle count, word digest, band keys and signature (one byte per MinHash value)."""
    rng = np.random.default_rng(settings.seed)
    shape = (settings.bands, settings.band_size)
    # Multiply-add hashing modulo 2**32 with odd multipliers (Dietzfelbinger, 1996).
    multipliers = rng.integers(2**32, size=math.prod(shape), dtype=np.uint32) | 1
    addends = rng.integers(2**32, size=math.prod(shape), dtype=np.uint32)
    band_multipliers = rng.integers(2**64, size=shape, dtype=np.uint64) | 1

    def compute_sketch(data: bytes) -> tuple:
        if not (words := data.lower().split()):
            return 0, None, None, None
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingles = hashes
        for shift in range(1, min(settings.shingle_words, len(words))):
            shingles = shingles[:-1] * GOLDEN_RATIO_64 + hashes[shift:]
        shingles = np.sort(mix64(shingles))
        shingles = shingles[changes(shingles)].astype(np.uint32)

        minhashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
            values = shingles[start : start + _SHINGLES_AT_ONCE, None] * multipliers
            values += addends
            np.minimum(minhashes, values.min(axis=0), out=minhashes)
        mixed = minhashes.reshape(shape) * band_multipliers
        bands = mixed.sum(axis=1).view(np.int64)
        signature = (mixed >> 56).astype(np.uint8).tobytes()
        return len(shingles), xxhash.xxh3_128_digest(hashes.tobytes()), bands, signature

    return make_struct_udf(
        compute_sketch,
        "n_shingles long, digest binary, bands array<long>, signature binary",
    )(text)


def _link_members_to_hub(members: DataFrame, key: str) -> DataFrame:
    """Add each group's smallest ``doc_id`` to its members as ``hub``, and drop the hub's own rows."""
    id_bounds = F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    grouped = add_group_aggregates(
        members, key, "doc_id", *id_bounds, having=F.col("hub") < F.col("last")
    )
    return grouped.filter(F.col("doc_id") != F.col("hub")).drop("last")


def _build_hub_tiles(candidates: DataFrame) -> DataFrame:
    """Create tiles with one hub on the build side and a salted subset of its candidates on the streamed side."""
    salted = candidates.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(get_shuffle_partitions(candidates)))
    )
    tile = F.struct("hub", "salt")
    build_side = _to_tile_rows(
        salted.select("hub", "salt").distinct(), tile, "hub", "hub", streamed=False
    )
    return build_side.union(
        _to_tile_rows(salted, tile, "doc_id", "doc_id", streamed=True)
    )


def _build_remaining_tiles(
    candidates: DataFrame, candidate_docs: DataFrame, hub_components: DataFrame
) -> DataFrame:
    """Create tiles that compare each hub's candidates with one another.

    The build side is a block of the candidates outside their largest component. The streamed side is a block of all
    the hub's candidates.
    """
    sizes = candidate_docs.groupBy("doc_id").agg(
        F.sum(F.col("n_shingles") + DOCUMENT_SHINGLES).alias("size")
    )
    nodes = sizes.join(hub_components.toDF("doc_id", "root"), "doc_id", "left")
    nodes = nodes.select(
        "doc_id", "size", F.coalesce("root", "doc_id").alias("component")
    )
    members = stage(candidates.join(nodes, "doc_id"))
    grid_shapes = (
        members.groupBy("hub", "component")
        .agg(F.sum("size").alias("size"))
        .groupBy("hub")
        .agg(
            F.max(F.struct("size", "component")).component.alias("largest"),
            F.ceil((F.sum("size") - F.max("size")) / TILE_SHINGLES).alias("rows"),
            F.ceil(F.sum("size") / (TILE_SHINGLES * STREAMED_PER_HELD)).alias(
                "columns"
            ),
        )
    )
    members = attach(members, grid_shapes.filter(F.col("rows") > 0), ["hub"], "inner")
    is_outside_largest = F.col("component") != F.col("largest")
    tile_row, tile_col = (
        F.pmod(F.xxhash64("doc_id", F.lit(axis)), F.col(axis))
        for axis in ("rows", "columns")
    )

    replica_cols = F.explode(F.sequence(F.lit(0), F.col("columns") - 1))
    # Two members outside the largest component only need comparing once, in the earlier of their tile rows.
    replica_rows = F.explode(
        F.sequence(
            F.lit(0), F.when(is_outside_largest, tile_row).otherwise(F.col("rows") - 1)
        )
    )
    build_side = (
        members.filter(is_outside_largest)
        .withColumn("row", tile_row)
        .withColumn("column", replica_cols)
    )
    streamed_side = members.withColumn("row", replica_rows).withColumn(
        "column", tile_col
    )
    tile_args = (F.struct("hub", "row", "column"), "doc_id", "component")
    return _to_tile_rows(build_side, *tile_args, streamed=False).union(
        _to_tile_rows(streamed_side, *tile_args, streamed=True)
    )


def _to_tile_rows(
    rows: DataFrame, tile: Column, doc_id: str, component: str, streamed: bool
) -> DataFrame:
    return rows.select(tile, F.lit(streamed), doc_id, component).toDF(
        "tile", "streamed", "doc_id", "component"
    )


def _verify_candidate_pairs(
    tiles: DataFrame, candidate_docs: DataFrame, settings: MinHashSettings
) -> DataFrame:
    # Spark estimates the size of the tiles from the table before the explode and might broadcast them.
    # A shuffle hash join prevents that and also avoids sorting the text.
    rows = tiles.hint("shuffle_hash").join(candidate_docs, "doc_id")
    rows = rows.select("tile", "streamed", "component", "signature", "text")
    sorted_rows = rows.repartition(
        get_shuffle_partitions(rows), "tile"
    ).sortWithinPartitions("tile", "streamed")
    return sorted_rows.mapInArrow(
        partial(_find_tile_edges, settings), "one long, other long"
    )


def _find_tile_edges(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[dict]:
        for (_, streamed), rows in groupby(iter_rows(batches), lambda row: row[:2]):
            if streamed:
                yield from (edge for row in rows for edge in tile.link(*row[2:]))
            else:
                tile = _Tile([row[2:] for row in rows], settings)

    return map(
        pa.RecordBatch.from_pylist, chunked(iter_edges(), _LINKS_AT_ONCE, lambda _: 1)
    )


class _Tile:
    """The in-memory build side of a tile, against which streamed documents are compared one at a time."""

    def __init__(
        self, build_docs: list[tuple[int, bytes, bytes]], settings: MinHashSettings
    ):
        components, signatures, self.texts = zip(*build_docs)
        self.settings = settings
        self.components = np.array(components)
        self.signatures = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(build_docs), -1
        )
        self.joined: dict[int, int] = {}
        self.vocabulary: dict[tuple, int] = {}
        self.sets: dict[int, np.ndarray] = {}
        num_hashes = self.signatures.shape[1]
        threshold = settings.similarity_percent / 100
        self.least_agreement = (
            num_hashes * threshold
            - SIGNATURE_DEVIATIONS * math.sqrt(num_hashes * threshold * (1 - threshold))
        )

    def link(self, component: int, signature: bytes, text: bytes) -> Iterator[dict]:
        """Merge a document's component with each other component containing a similar document, yielding the edges."""
        while component in self.joined:
            component = self.joined[component]
        other_indices = np.flatnonzero(self.components != component)
        agreement = (
            self.signatures[other_indices] == np.frombuffer(signature, np.uint8)
        ).sum(axis=1, dtype=np.uint16)
        if not len(candidates := other_indices[agreement >= self.least_agreement]):
            return
        for other in set(
            self.components[candidates[self._similar(text, candidates)]].tolist()
        ):
            yield {"one": component, "other": other}
            self.components[self.components == component] = self.joined[component] = (
                other
            )
            component = other

    def _similar(self, text: bytes, indices: np.ndarray) -> np.ndarray:
        """Check which documents at ``indices`` meet the Jaccard threshold with ``text``, using shingles, not hashes."""
        shingle_sets = [self._set(index) for index in indices.tolist()]
        shingles = self._shingles(text)
        is_present = np.zeros(len(self.vocabulary) + 1, bool)
        is_present[[self.vocabulary.get(shingle, -1) for shingle in shingles]] = True
        sizes = np.array([len(shingle_ids) for shingle_ids in shingle_sets])
        intersection = np.add.reduceat(
            is_present[np.concatenate(shingle_sets)],
            np.cumsum(sizes) - sizes,
            dtype=np.int64,
        )
        return 100 * intersection >= self.settings.similarity_percent * (
            sizes + len(shingles) - intersection
        )

    def _set(self, index: int) -> np.ndarray:
        if index not in self.sets:
            vocabulary = self.vocabulary
            shingles = self._shingles(self.texts[index])
            self.sets[index] = np.array(
                [
                    vocabulary.setdefault(shingle, len(vocabulary))
                    for shingle in shingles
                ]
            )
        return self.sets[index]

    def _shingles(self, text: bytes) -> set[tuple]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[shift:]
                    for shift in range(min(self.settings.shingle_words, len(words)))
                )
            )
        )
