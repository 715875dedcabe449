"""Score documents for toxicity after reversing obfuscation used to evade filters.

Texts are deobfuscated by :mod:`gatehouse.llm.deobfuscation`. Words and prefixes that are significantly more frequent in
toxic examples are selected as features (cues). A sparse logistic regression combines them with symbol counts to correct
for text length, since long documents match some cues by chance. A document's score depends only on its text.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    chunked,
    sliding_uint64_view,
    iter_rows,
    find_runs,
    mix64,
)
from gatehouse.llm.columns import utf8_bytes, with_fields
from gatehouse.llm.deobfuscation import (
    CHUNK_BYTES,
    SYMBOL_BITS,
    BYTE_TO_SYMBOL,
    Decoder,
    fit_character_model,
)
from gatehouse.runtime.scratch import scratch_scope, stage

DEFAULT_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 40_000

FEATURE_BITS = 22
STEM_BYTES = range(4, 9)

# Minimum toxic-to-clean frequency ratio and likelihood-ratio statistic for a feature to be selected as a cue.
MIN_CUE_RATIO = 3
MIN_CUE_EVIDENCE = 15
MAX_CUES = 8192

L1_PENALTY = 0.5
TRAINING_STEPS = 600

_NUM_COUNT_FEATURES = 2**SYMBOL_BITS

Batches = Iterator[pa.RecordBatch]


class ToxicityModel(NamedTuple):
    """Fitted parameters needed for scoring; about 4 MB regardless of corpus size.

    Attributes:
        symbol_costs: The character language model.
        cues: Hashes of the selected features.
        weights: One coefficient per cue, one per symbol count, and the intercept.
    """

    symbol_costs: np.ndarray
    cues: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on ``labels`` (``doc_id``, ``toxic``).

    The classifier trains on at most ``max_training_rows`` labelled documents, sampled by id hash and deduplicated by
    text. Null labels, null ids and labels without a matching document are ignored. Conflicting labels for the same id
    or text resolve to toxic. If there are no toxic examples, all scores are near 0.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", utf8_bytes("text").alias("text"))
    symbol_costs = fit_character_model(texts)
    valid_labels = labels.filter(F.col("toxic").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_training_rows
    )

    with scratch_scope(spark):
        deduplicated = (
            texts.join(F.broadcast(sample), "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        deobfuscated_text = _deobfuscate(
            F.col("text"), spark.sparkContext.broadcast(symbol_costs)
        )
        examples = stage(deduplicated.select(deobfuscated_text.alias("text"), "toxic"))
        cues = _select_cues(examples)
        schema = "order long, toxic boolean, cues array<short>, values array<float>, amounts array<float>"
        encoded = examples.select("text", "toxic", F.xxhash64("text")).mapInArrow(
            partial(_encode_examples, cues), schema
        )
        return ToxicityModel(
            symbol_costs,
            cues,
            _fit_weights(encoded.toArrow().sort_by("order"), len(cues)),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1, over the full text) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null text is scored as empty text. Ids are not used, and each input row produces one output row.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        symbol_costs, cues, weights = broadcast_model.value
        decoder = Decoder(symbol_costs)
        cue_index = _build_cue_index(cues)
        for texts in batches:
            logits = [
                _Examples.of(decoder.restore(chunk), cue_index).times(weights)
                for chunk in _chunk_texts(texts)
            ]
            yield pa.array(_sigmoid(np.concatenate([[], *logits])))

    scored = with_fields(docs, F.struct(score(utf8_bytes("text")).alias("score")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(
        docs.select(F.struct("*").alias("doc"), "text"), model, threshold
    )
    return scored.filter(F.col("predicted") == 0).select("doc.*")


def deobfuscate_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``restored``, the lowercased, deobfuscated text used for scoring, to help debug rejected documents."""
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(model.symbol_costs)
    return docs.withColumn(
        "restored", _deobfuscate(utf8_bytes("text"), broadcast_costs).cast("string")
    )


class _Examples(NamedTuple):
    """Feature matrix with one row per text.

    Log-scaled cue counts are stored in sparse COO format (``rows``, column indices in ``places``, and ``values``).
    ``amounts`` holds the dense log-scaled symbol counts. The intercept column is implicit.
    """

    rows: np.ndarray
    places: np.ndarray
    values: np.ndarray
    amounts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], cue_index: np.ndarray) -> "_Examples":
        rows, features = _features(texts)
        cols = cue_index[features]
        matches = np.flatnonzero(cols >= 0)
        coords, cue_counts = np.unique(
            rows[matches] << FEATURE_BITS | cols[matches], return_counts=True
        )
        symbol_counts = [
            np.bincount(
                np.frombuffer(text.translate(BYTE_TO_SYMBOL), np.uint8),
                minlength=_NUM_COUNT_FEATURES,
            )
            for text in texts
        ]
        return cls(
            coords >> FEATURE_BITS,
            coords % 2**FEATURE_BITS,
            np.log2(1 + cue_counts),
            np.log1p(np.array(symbol_counts) / 200),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        cue_logits = np.bincount(
            self.rows, weights[self.places] * self.values, len(self.amounts)
        )
        return (
            cue_logits
            + np.einsum("ij,j", self.amounts, weights[-_NUM_COUNT_FEATURES - 1 : -1])
            + weights[-1]
        )

    def transposed_times(self, vector: np.ndarray, num_cues: int) -> np.ndarray:
        cue_sums = np.bincount(self.places, vector[self.rows] * self.values, num_cues)
        return np.concatenate(
            [cue_sums, np.einsum("i,ij", vector, self.amounts), [vector.sum()]]
        )


def _deobfuscate(text: Column, broadcast_costs: Broadcast) -> Column:
    @F.arrow_udf("binary")
    def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(broadcast_costs.value)
        for texts in batches:
            yield pa.array(
                [
                    text
                    for chunk in _chunk_texts(texts)
                    for text in decoder.restore(chunk)
                ],
                pa.binary(),
            )

    return restore(text)


def _chunk_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    return chunked((text.as_py() for text in texts), CHUNK_BYTES)


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and feature hashes for each text's distinct words and their ``STEM_BYTES``-length prefixes."""
    data = b" ".join(texts)
    starts, lengths = find_runs(
        np.frombuffer(data.translate(BYTE_TO_SYMBOL), np.uint8) > 0
    )
    word_counts = np.diff(
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )
    rows = np.repeat(np.arange(len(texts)), word_counts)
    windows = sliding_uint64_view(data)
    prefixes = windows[starts].astype(np.uint64)
    suffixes = windows[np.maximum(starts + lengths - 8, starts)]
    unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    word_hashes = mix64(
        mix64(prefixes >> unused_bits)
        + (suffixes >> unused_bits)
        + lengths.astype(np.uint64)
    )
    order = np.argsort(dedup_keys := word_hashes + rows.view(np.uint64))
    unique_indices = np.sort(order[changes(dedup_keys[order])])
    rows = rows[unique_indices]
    prefixes = prefixes[unique_indices]
    lengths = lengths[unique_indices]
    parts = [(rows, word_hashes[unique_indices])]
    for prefix_length in STEM_BYTES:
        eligible = np.flatnonzero(lengths >= prefix_length)
        rows = rows[eligible]
        prefixes = prefixes[eligible]
        lengths = lengths[eligible]
        parts.append((rows, prefixes >> 8 * (8 - prefix_length)))
    rows, keys = map(np.concatenate, zip(*parts))
    return rows, (mix64(keys) * GOLDEN_RATIO_64 >> 64 - FEATURE_BITS).view(np.int64)


def _build_cue_index(cues: np.ndarray) -> np.ndarray:
    cue_index = np.full(2**FEATURE_BITS, -1, np.int16)
    cue_index[cues] = np.arange(len(cues))
    return cue_index


def _count_features(batches: Batches) -> Batches:
    counts = np.zeros((2, 2**FEATURE_BITS), np.int32)
    for chunk in chunked(iter_rows(batches), CHUNK_BYTES, lambda row: len(row[0])):
        texts, labels = zip(*chunk)
        rows, features = _features(texts)
        np.add.at(
            counts.ravel(),
            np.array(labels, np.int64)[rows] << FEATURE_BITS | features,
            np.int32(1),
        )
    seen = np.flatnonzero(counts[0] | counts[1])
    yield pa.record_batch(
        {"feature": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _select_cues(examples: DataFrame) -> np.ndarray:
    """Select the features most associated with toxicity, ranked by Dunning's log-likelihood ratio (LLR)."""
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    counts = examples.mapInArrow(_count_features, "feature long, clean int, toxic int")
    counts = counts.groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def compute_llr_term(observed: Column, class_size: int) -> Column:
        expected = (toxic + clean) * class_size / (n_toxic + n_clean)
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    llr = 2 * (compute_llr_term(toxic, n_toxic) + compute_llr_term(clean, n_clean))
    candidates = counts.filter(
        (toxic * n_clean >= MIN_CUE_RATIO * clean * n_toxic) & (llr >= MIN_CUE_EVIDENCE)
    )
    return (
        candidates.orderBy(llr.desc(), "feature")
        .limit(MAX_CUES)
        .toArrow()["feature"]
        .to_numpy()
    )


def _encode_examples(cues: np.ndarray, batches: Batches) -> Batches:
    cue_index = _build_cue_index(cues)
    for chunk in chunked(iter_rows(batches), CHUNK_BYTES, lambda row: len(row[0])):
        texts, labels, sort_keys = zip(*chunk)
        examples = _Examples.of(texts, cue_index)
        offsets = np.searchsorted(examples.rows, np.arange(len(texts) + 1))
        cue_lists = pa.ListArray.from_arrays(offsets, examples.places.astype(np.int16))
        values = pa.ListArray.from_arrays(offsets, examples.values.astype(np.float32))
        count_features = list(examples.amounts.astype(np.float32))
        yield pa.record_batch(
            {
                "order": sort_keys,
                "toxic": labels,
                "cues": cue_lists,
                "values": values,
                "amounts": count_features,
            }
        )


def _fit_weights(table: pa.Table, num_cues: int) -> np.ndarray:
    """Fit a logistic regression using accelerated projected gradient descent.

    Cue weights are constrained to be non-negative and symbol count weights non-positive, so a text without cues
    never scores above the intercept. An L1 penalty on both keeps most weights at zero.
    """
    labels = table["toxic"].to_numpy()
    rows = table["cues"].combine_chunks().value_parent_indices().to_numpy()
    cols, values, count_features = (
        table[name].combine_chunks().flatten().to_numpy()
        for name in table.column_names[2:]
    )
    examples = _Examples(
        rows,
        cols.astype(int),
        values,
        count_features.reshape(-1, _NUM_COUNT_FEATURES).astype(float),
    )
    signs = np.repeat([1, -1, 0], [num_cues, _NUM_COUNT_FEATURES, 1])
    # A diagonal upper bound on the Hessian of the loss gives a safe step size for each weight.
    step_sizes = 4 / (
        1 + examples.transposed_times(examples.times(np.ones(len(signs))), num_cues)
    )

    weights = lookahead = np.where(signs, 0.0, -10.0 * (not labels.any()))
    for step in range(TRAINING_STEPS):
        gradient = examples.transposed_times(
            _sigmoid(examples.times(lookahead)) - labels, num_cues
        )
        new_weights = lookahead - step_sizes * (gradient + L1_PENALTY * signs)
        new_weights[new_weights * signs < 0] = 0
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
