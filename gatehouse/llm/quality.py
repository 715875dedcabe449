"""Quality rules with adaptive thresholds per language and source.

Signal distributions vary by language and source: German words are long, and programming forums contain many symbols.
Each signal is therefore summarised in a quantile sketch per language and source, and a document fails if it lies far
outside its group's interquartile range (IQR). No fixed fraction is dropped, so a clean source keeps all its documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm import quantile_sketch
from gatehouse.llm.arrays import changes, groups, make_struct_udf
from gatehouse.llm.columns import pack_rows, unpack_rows, utf8_bytes, with_fields
from gatehouse.operators.columns import unpivot
from gatehouse.operators.lookup import attach
from gatehouse.runtime.scratch import stage

SYMBOLS = b"#*$%&|<>"
GROUP_KEYS = ("lang", "source")

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
_CHARACTER_COUNTS_SCHEMA = "n_capitals long, n_letters long"
_QUARTILES = {"first": 0.25, "third": 0.75}


class Rule(NamedTuple):
    """A quality signal, defined as the ratio ``count / per``, and whether low or high outliers fail.

    ``least_spread`` is a lower bound on the IQR, for groups in which nearly all documents have the same value.
    """

    name: str
    count: str
    per: str
    least_spread: float
    low_fails: bool = False
    high_fails: bool = True

    def signal(self) -> Column:
        """Compute the signal from a document's metrics. Returns null if the document has no words."""
        return F.try_divide(self.count, self.per)


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.5, low_fails=True),
    Rule("symbols", "n_symbols", "n_words", 0.025),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.1),
    Rule("capitals", "n_capitals", "word_chars", 0.04),
    Rule("letters", "n_letters", "word_chars", 0.05, low_fails=True, high_fails=False),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Configuration for quality filtering.

    Attributes:
        reach: IQR multiplier that sets the distance between a quartile and its threshold.
        language_weight: Weight, in documents, of the language-level quartiles when averaged with a group's own.
            Small sources are thus smoothed towards their language, while large sources rely on their own quartiles.
        min_words, max_repeated_percent: Fixed thresholds for the base rules, which apply to every group.
    """

    rules: Sequence[Rule] = RULES
    reach: float = 4
    language_weight: float = 30
    min_words: int = 50
    max_repeated_percent: float = 50

    def base_failed(self) -> Column:
        """Return whether a document's metrics violate a base rule."""
        is_repetitive = (
            F.col("n_repeat_words") * 100 > F.col("n_words") * self.max_repeated_percent
        )
        return (F.col("n_words") < self.min_words) | is_repetitive


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over each document's full text. All counts are 0 for null or empty text.

    The columns are ``n_words`` (split on ASCII whitespace), ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier one), ``n_repeat_words``
    (words in a repeated trigram), ``n_capitals`` (A-Z) and ``n_letters`` (including all non-ASCII characters).
    """
    return with_fields(
        docs,
        make_struct_udf(
            _compute_text_counts, f"{_COUNTS_SCHEMA}, {_CHARACTER_COUNTS_SCHEMA}"
        )(utf8_bytes("text")),
    )


def sketch_signals(
    metrics_df: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Build a persistable sketch per language, source and ``rule`` from the documents that pass the base rules."""
    signals = {rule.name: rule.signal() for rule in policy.rules}
    values_df = unpivot(
        metrics_df.filter(~policy.base_failed()), signals, "rule", "value", GROUP_KEYS
    )
    return quantile_sketch.build_sketch(
        values_df, [*GROUP_KEYS, "rule"], F.col("value")
    )


def compute_thresholds(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute ``low`` and ``high`` thresholds per language, source and ``rule`` from a sketch or union of sketches."""
    group_keys = [*GROUP_KEYS, "rule"]
    lang_keys = ["lang", "rule"]
    sketches = stage(quantile_sketch.merge(sketches, group_keys))
    group_quartiles = quantile_sketch.estimate_quantiles(
        sketches, group_keys, _QUARTILES
    )
    lang_quartiles = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(sketches, lang_keys), lang_keys, _QUARTILES
    )
    joined_df = attach(
        group_quartiles,
        lang_quartiles.select(*lang_keys, F.struct(*_QUARTILES).alias("pooled")),
        lang_keys,
    )

    group_weight = F.col("count") / (F.col("count") + policy.language_weight)
    q1, q3 = (
        group_weight * F.col(name) + (1 - group_weight) * F.col("pooled")[name]
        for name in _QUARTILES
    )
    min_iqr = F.coalesce(
        *(
            F.when(F.col("rule") == rule.name, rule.least_spread)
            for rule in policy.rules
        )
    )
    margin = policy.reach * F.greatest(q3 - q1, min_iqr)
    return joined_df.select(
        *group_keys, (q1 - margin).alias("low"), (q3 + margin).alias("high")
    )


def apply_thresholds(
    metrics_df: DataFrame,
    thresholds: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Join the output of :func:`compute_thresholds` and add ``base_failed``, ``failed_rules`` and ``kept``.

    A null language or source forms its own group. Values equal to a threshold pass, and groups without thresholds
    are checked against the base rules only. IDs are ignored and rows are not deduplicated. Returns one output row
    per input row.
    """
    threshold_map = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("low", "high")))
    )
    signals = F.struct(*(rule.signal().alias(rule.name) for rule in policy.rules))
    df = pack_rows(
        metrics_df,
        signals=signals,
        base_failed=policy.base_failed(),
        **{name: F.col(name) for name in GROUP_KEYS},
    )
    df = attach(
        df,
        thresholds.groupBy(*GROUP_KEYS).agg(threshold_map.alias("limits")),
        GROUP_KEYS,
    )

    def check_rule(rule: Rule) -> Column:
        value = F.col("signals")[rule.name]
        bounds = F.col("limits")[rule.name]
        return F.when(
            (value < bounds.low) & rule.low_fails
            | (value > bounds.high) & rule.high_fails,
            rule.name,
        )

    df = df.withColumn(
        "failed_rules", F.array_compact(F.array(*map(check_rule, policy.rules)))
    )
    passed = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return unpack_rows(
        df.withColumn("kept", passed), "base_failed", "kept", "failed_rules"
    )


def assess_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy(), with_text: bool = True
) -> DataFrame:
    """Compute quality metrics once and evaluate the documents against thresholds derived from those metrics.

    If ``with_text`` is false, the text is dropped before staging.
    """
    metrics_df = stage(
        add_quality_metrics(docs)
        if with_text
        else add_quality_metrics(docs).drop("text")
    )
    return apply_thresholds(
        metrics_df,
        compute_thresholds(sketch_signals(metrics_df, policy), policy),
        policy,
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    # In UTF-8, each code point has exactly one ASCII byte (< 128) or one leading byte (>= 192).
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256).tolist()
    non_ascii = sum(byte_counts[192:])
    capitals = sum(byte_counts[ord("A") : ord("Z") + 1])
    word_chars = (
        sum(byte_counts[:128])
        + non_ascii
        - sum(byte_counts[9:14])
        - byte_counts[ord(" ")]
    )
    letters = non_ascii + capitals + sum(byte_counts[ord("a") : ord("z") + 1])
    symbols = sum(byte_counts[byte] for byte in SYMBOLS)
    dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        word_chars,
        symbols,
        dup_lines,
        _count_repeated_words(words),
        len(lines),
        capitals,
        letters,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words that are part of a repeated trigram.

    Words are encoded by their first index and bigrams by their rank, so each trigram fits in a single integer.
    """
    if len(words) < 4:
        return 0
    word_ids = np.fromiter(
        map({}.setdefault, words, range(len(words))), np.int64, len(words)
    )
    bigram_ids = np.unique(
        word_ids[:-2] * len(words) + word_ids[1:-1], return_inverse=True
    )[1]
    trigram_ids = bigram_ids * len(words) + word_ids[2:]
    order = np.argsort(trigram_ids)
    _, sizes = groups(changes(trigram_ids[order]))
    is_repeated = np.zeros(len(words), bool)
    is_repeated[np.add.outer(order[np.repeat(sizes > 1, sizes)], np.arange(3))] = True
    return int(np.count_nonzero(is_repeated))
