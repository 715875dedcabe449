"""Detect and redact personally identifiable information (PII).

Regex patterns detect structured PII. A skip-chain conditional random field (CRF) adds names, credentials and account
numbers, and propagates a label from one mention to all identical or similar mentions in the document. For example, a
name introduced once with "Dr." is detected wherever it recurs, as is a phone number repeated without its country code.
Tagging runs map-side, so documents are never shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gatehouse.llm import skip_chain
from gatehouse.llm.arrays import chunked
from gatehouse.llm.columns import (
    utf8_bytes,
    with_fields,
    unpack_with_text,
    replace_spans,
)
from gatehouse.llm.pii_patterns import Span, find_pattern_spans
from gatehouse.llm.pii_tokens import (
    LABELS,
    Token,
    TokenGraph,
    are_adjacent_words,
    prior_weights,
)

MAX_TRAINING_ROWS = 300
PRIOR_PRECISION = 1.0
TRAINING_STEPS = 30

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_CHUNK_CHARS = 2**18


def fit_entity_model(
    docs: DataFrame,
    annotations_col: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> skip_chain.Weights:
    """Train the CRF on at most ``max_training_rows`` documents, sampled by text hash.

    ``annotations_col`` names a column of ground-truth spans (``kind``, ``start``, ``end``). If omitted, training is
    weakly supervised: tokens are labelled where patterns, cues or lowercase usage give clear evidence, and all others
    are latent. Weights are initialised to, and regularised towards, the priors in :mod:`gatehouse.llm.pii_tokens`,
    so an empty DataFrame yields those priors.
    """
    true_spans = (
        F.col(annotations_col) if annotations_col else F.lit(None).cast(_SPANS_SCHEMA)
    )
    df = docs.select(
        F.xxhash64("text").alias("lot"),
        utf8_bytes("text").alias("text"),
        true_spans.alias("truth"),
    )
    max_hash = (
        df.select("lot")
        .distinct()
        .orderBy("lot")
        .limit(max_training_rows)
        .agg(F.max("lot"))
        .first()[0]
    )
    sample = sorted(
        df.where(F.col("lot") <= F.lit(max_hash)).dropDuplicates(["lot"]).collect()
    )

    token_graph, labels = TokenGraph(), []
    for _, data, spans in sample:
        text = data.decode(errors="replace")
        token_graph.add(text, find_pattern_spans(text))
        doc_slice = slice(*token_graph.bounds[-2:])
        if spans is None:
            labels += token_graph.evident[doc_slice]
        else:
            labels += [
                _get_true_label(token, spans) for token in token_graph.tokens[doc_slice]
            ]
    allowed = np.array(
        [known in (None, label) for known in labels for label in LABELS], bool
    ).reshape(-1, len(LABELS))
    return skip_chain.fit(
        token_graph.graph(), allowed, prior_weights(), PRIOR_PRECISION, TRAINING_STEPS
    )


def detect_pii(docs: DataFrame, model: skip_chain.Weights) -> DataFrame:
    """Add a ``spans`` column with the PII found in each document's full text.

    Each span has ``kind``, ``start``, ``end`` and ``by_pattern``. Offsets are in code points and ``end`` is exclusive.
    Spans are sorted by start. Overlapping pattern matches of different kinds are all retained; model spans never
    overlap another span. Null or empty text has no spans. IDs are ignored. Returns one output row per input row.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_SPANS_SCHEMA))

    @F.arrow_udf(_SPANS_SCHEMA)
    def detect_spans(batch: pa.Array) -> pa.Array:
        texts = (data.as_py().decode(errors="replace") for data in batch)
        return pa.array(
            [
                spans
                for chunk in chunked(texts, _CHUNK_CHARS)
                for spans in _tag_texts(chunk, model)
            ],
            arrow_type,
        )

    return with_fields(docs, F.struct(detect_spans(utf8_bytes("text")).alias("spans")))


def redact(
    docs: DataFrame, model: skip_chain.Weights, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each PII span with ``placeholder``, preserving the columns of ``docs``."""
    tagged_df = detect_pii(
        docs.select(F.struct("*").alias("doc"), "text"), model
    ).withColumnRenamed("doc", "row")

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last.end, span.end))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span.start < last.end, merged).otherwise(
            F.array_append(acc, span)
        )

    disjoint_spans = F.aggregate("spans", F.array().cast(_SPANS_SCHEMA), merge_span)
    return unpack_with_text(
        tagged_df,
        F.when(
            F.col("text").isNotNull(),
            replace_spans(F.col("text"), disjoint_spans, placeholder),
        ),
    )


def _get_true_label(token: Token, spans: Sequence) -> str | None:
    """Return the token's ground-truth label, or None if its span is of a kind the model does not support."""
    kind = next(
        (span["kind"] for span in spans if span["start"] <= token.start < span["end"]),
        "none",
    )
    return kind if kind in LABELS else None


def _tag_texts(texts: list[str], model: skip_chain.Weights) -> Iterator[list[tuple]]:
    token_graph = TokenGraph()
    pattern_spans = [find_pattern_spans(text) for text in texts]
    for text, matches in zip(texts, pattern_spans):
        token_graph.add(text, matches)
    labels = skip_chain.infer_marginals(token_graph.graph(), model)[0].argmax(axis=1)
    for text, matches, (start, end) in zip(
        texts, pattern_spans, pairwise(token_graph.bounds)
    ):
        labelled_tokens = [
            (token_graph.tokens[i], LABELS[labels[i]])
            for i in start + np.flatnonzero(labels[start:end])
        ]
        spans = [(*span, True) for span in matches] + [
            (*span, False) for span in _build_entity_spans(text, labelled_tokens)
        ]
        yield sorted(spans, key=lambda span: span[1])


def _build_entity_spans(
    text: str, labelled_tokens: list[tuple[Token, str]]
) -> list[Span]:
    """Build spans from labelled tokens outside pattern matches, merging the adjacent words of a name into one span."""
    spans, previous = [], None
    for token, label in labelled_tokens:
        if token.pattern:
            continue
        is_continuation = (
            previous
            and spans[-1].kind == label
            and are_adjacent_words(text, previous, token)
        )
        spans.append(
            Span(
                label, spans.pop().start if is_continuation else token.start, token.end
            )
        )
        previous = token
    return spans
