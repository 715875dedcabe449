import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from gatehouse.llm import queries
from gatehouse.llm.columns import word_count
from gatehouse.llm.mixing import MixSettings, allocate_budget, mix, named_weights
from tests.llm.corpora import (
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_table,
    uses_python_execution,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            over_cap := {
                source: 2 * sizes[source]
                for source in targets
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped_targets | targets
        capped_targets |= over_cap
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def assert_meets_targets(allocations):
    """Assert that each source meets its word budget, given a (source, text, result row) tuple per document."""
    by_source = defaultdict(list)
    for source, text, row in allocations:
        assert row.size == count_words(text) and 0 <= row.taken <= 2 * row.size
        by_source[source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert sum(row.taken for row in rows) == pytest.approx(target, abs=0.5001)
        assert sum(row.taken % row.size > 0 for row in rows if row.size) <= 1
        assert len({row.taken // row.size for row in rows if row.size}) <= 2


def test_query_meets_source_budgets_without_python_execution(spark, sample_dir):
    result_df = queries.source_mix(spark, sample_dir)
    assert not uses_python_execution(result_df)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    docs = read_table(sample_dir, "documents")
    assert_meets_targets(
        [(doc["source"], doc["text"], rows_by_id[doc["doc_id"]]) for doc in docs]
    )


def test_allocation_is_independent_of_partitioning_with_edge_cases_and_skew(
    spark, as_if_large, configure
):
    rng = random.Random(0)
    source_names = ["hot"] * 4 + ["a", "B", "é", "😀", "￿", "", None]
    rows = [
        (
            n,
            rng.choice([None, "", *[generate_text(n, 1 + n % 40)] * 8]),
            rng.choice(source_names),
        )
        for n in range(500)
    ]
    rows += [
        *rows[:30],
        (None, "a b", "a"),
        (None, "c", "a"),
        (900, generate_text(1, 100_000), "long"),
        (901, " ", "blank"),
    ]
    ids, texts, sources = zip(*rows)
    results = []
    for num_partitions in (2, 13):
        configure("spark.sql.shuffle.partitions", num_partitions)
        docs_df = with_conflicting_columns(
            create_documents_df(spark, texts, ids, num_partitions, source=sources),
            "size",
            "taken",
        )
        results.append(
            allocate_budget(
                docs_df, word_count(F.col("text")), queries.TRAINING_MIX
            ).collect()
        )
    assert_same_rows(*results)
    assert len(results[0]) == len(rows) and preserves_conflicting_columns(results[0])
    assert_meets_targets([(row.source, row.text, row) for row in results[0]])


def test_mix_upsamples_downsamples_and_truncates_to_exact_word_budget(spark):
    texts = [" " + generate_text(seed, 10).replace(" ", "\n ") for seed in range(30)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, source=["up", "down", "out"] * 10),
        "size",
        "taken",
    )
    mixed_df = mix(
        docs_df, MixSettings(named_weights({"up": 257, "down": 43}), max_epochs=3)
    )
    rows, word_counts = mixed_df.collect(), Counter()
    for row in rows:
        assert texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        word_counts[row.source] += count_words(row.text)
    assert word_counts == {"up": 257, "down": 43}
    assert len(rows) == 26 + 5 and mixed_df.dtypes == docs_df.dtypes


def test_different_seeds_sample_different_documents(spark):
    docs_df = create_documents_df(spark, ["word"] * 100)
    configs = [
        MixSettings(named_weights({}, others=1), volume=0.5, seed=seed)
        for seed in (0, 1)
    ]
    first_ids, second_ids = (
        {row.doc_id for row in mix(docs_df, config).collect()} for config in configs
    )
    assert len(first_ids) == len(second_ids) == 50 and first_ids != second_ids


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    assert mix(create_documents_df(spark, texts), queries.TRAINING_MIX).collect() == []
