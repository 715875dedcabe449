import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatehouse.llm import quantile_sketch, queries
from gatehouse.llm.quality import assess_quality
from gatehouse.runtime.actions import create_small_dataframe
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_table,
    with_conflicting_columns,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_merged_sketches_stay_within_relative_error(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 3, 2700).tolist()
    df = create_small_dataframe(
        spark,
        [(n % 7, value) for n, value in enumerate([*values, None])],
        "day int, value double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["day"], F.col("value")), []
    )
    probabilities = {"zero": 0.05, "low": 0.25, "high": 0.99, "top": 1.0}
    estimates = quantile_sketch.estimate_quantiles(merged_df, [], probabilities).first()
    exact_quantiles = np.quantile(
        values, list(probabilities.values()), method="inverted_cdf"
    )
    assert list(estimates) == pytest.approx(
        [3000, *exact_quantiles], rel=quantile_sketch.RELATIVE_ERROR * 1.001
    )


def test_thresholds_adapt_to_language_and_source(spark, as_if_large):
    def make_symbol_text(seed):
        return generate_text(seed, 100).replace(" ", " #", 30)

    def make_long_word_text(seed):
        return " ".join(word * 2 for word in generate_text(seed, 100).split())

    groups = [
        ("en", "news", 300, lambda seed: generate_text(seed, 100)),
        ("en", "code", 300, make_symbol_text),
    ]
    groups += [
        (None, None, 100, make_long_word_text),
        ("en", "news", 1, make_symbol_text),
        ("en", "news", 1, make_long_word_text),
    ]
    groups += [
        ("en", "tiny", 1, make_long_word_text),
        ("en", "other", 1, lambda seed: generate_text(seed, 100)),
    ]
    langs, sources, texts = zip(
        *(
            (lang, source, make_text(n))
            for lang, source, count, make_text in groups
            for n in range(count)
        )
    )
    rows = assess_quality(
        create_documents_df(spark, texts, lang=langs, source=sources)
    ).collect()
    assert {row.doc_id: row.failed_rules for row in rows if not row.kept} == {
        700: ["symbols"],
        701: ["word_length"],
        702: ["word_length"],
    }


def test_edge_case_rows_match_reference_metrics(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "É",
        "😀",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        "\xa0",
        "#",
        "<",
    ]
    texts = [
        None,
        "",
        generate_text(1, 200_000),
        "a a a a",
        generate_text(2, 49),
        generate_text(2, 50),
        generate_text(2, 50),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(100)]
    nulls = [None] * len(texts)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, nulls, lang=nulls), "kept", "n_words", "value"
    )
    rows = assess_quality(docs_df).collect()
    assert len(rows) == len(texts) and preserves_conflicting_columns(rows)
    assert all(
        tuple(row[name] for name in METRIC_COLUMNS)
        == reference_quality_metrics(row.text)
        for row in rows
    )
    assert all(row.kept is False for row in rows if row.base_failed)


def test_empty_input(spark):
    assert assess_quality(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_metrics_and_quality_labels(spark, sample_dir):
    results_by_id = collect_by_doc_id(queries.quality_filter_results(spark, sample_dir))
    for row in read_table(sample_dir, "documents"):
        assert tuple(
            results_by_id[row["doc_id"]][name] for name in METRIC_COLUMNS
        ) == reference_quality_metrics(row["text"])
    eligible_labels = [
        row
        for row in read_table(sample_dir, "labels")
        if not results_by_id[row["doc_id"]].base_failed
    ]
    high_quality_kept, low_quality_kept = (
        [
            results_by_id[row["doc_id"]].kept
            for row in eligible_labels
            if row["quality"] == label
        ]
        for label in (1, 0)
    )
    assert sum(high_quality_kept) >= 0.98 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.2 * len(low_quality_kept)
