import random
from itertools import combinations

import pytest

from gatehouse.llm import minhash, queries
from gatehouse.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from gatehouse.llm.star_components import find_connected_components
from gatehouse.runtime.actions import create_small_dataframe
from tests.llm.corpora import (
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, clusters_of

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_deduplicate(rows, shingle_size):
    shingle_sets = [(doc_id, get_shingles(text, shingle_size)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    pairs = (
        (a, b)
        for a, b in combinations(candidates, 2)
        if 0.8 <= len(a[1]) / len(b[1]) <= 1.25
    )
    clusters = clusters_of(
        (i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 80 * len(a | b)
    )
    components = {
        doc_id: min(clusters.get(doc_id, [doc_id])) for doc_id, _ in shingle_sets
    }
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.random()}"
    return " ".join(words)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_deduplicate(
        [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")], 2
    )
    assert_same_rows(queries.near_duplicate_documents(spark, sample_dir), expected)


def test_finds_all_duplicates_in_large_cluster_near_similarity_threshold(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(minhash, "TILE_SHINGLES", 10_000)
    rng = random.Random(0)
    texts = [generate_text(1, 100)]
    for _ in range(400):
        texts.append(apply_random_edits(rng.choice(texts), rng.randrange(3, 9), rng))
    texts += [texts[7]] * 200
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), MinHashSettings(shingle_words=2)
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS),
        brute_force_deduplicate(list(enumerate(texts)), 2),
    )


def test_edge_cases_match_brute_force(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        *enumerate(
            [
                None,
                None,
                "",
                " \t",
                "One",
                "one\n",
                "É",
                "é",
                "a b c d e",
                "a b c d e f",
                "a b c d e f g h",
            ]
        ),
        (20, long_text),
        (-20, f"{long_text} more"),
        (30, generate_text(2, 30)),
        (30, generate_text(2, 30)),
        (30, generate_text(3, 30)),
        (31, generate_text(3, 31)),
        (None, generate_text(3, 30)),
    ]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, ids), "kept")
    actual = find_near_duplicates(docs_df, MinHashSettings(shingle_words=2)).collect()
    assert_same_rows(
        [[row[name] for name in RESULT_COLUMNS] for row in actual],
        brute_force_deduplicate(rows, 2),
    )
    assert preserves_conflicting_columns(actual)


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (4, generate_text(2, 200)),
    ]
    rows += [(6, None), (None, "a"), (None, "a")]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, ids), "place")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("shape", ["chain", "hub"])
def test_connected_components_are_labeled_by_min_node_id(spark, shape):
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 200)
    edges = (
        list(zip(nodes, nodes[1:]))
        if shape == "chain"
        else [(max(nodes), node) for node in nodes] * 2
    )
    edges += [(1000, 1001), (1002, 1002)]
    expected = [
        (node, min(cluster))
        for node, cluster in clusters_of(edges).items()
        if node != min(cluster)
    ]
    assert_same_rows(
        find_connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ),
        expected,
    )
