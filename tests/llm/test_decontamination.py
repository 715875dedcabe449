import hashlib
import re
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gatehouse.llm import queries
from gatehouse.llm.decontamination import OverlapLimits, decontaminate, find_overlap
from gatehouse.llm.suffix_automaton import SuffixAutomaton
from gatehouse.runtime.actions import create_small_dataframe
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    preserves_conflicting_columns,
    get_executed_plan,
    generate_text,
    read_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)
BENCHMARK_ITEM = generate_text("item", 20)


def items(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


def get_parquet_size_bytes(directory):
    return sum(path.stat().st_size for path in Path(directory).rglob("*.parquet"))


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def build_ngram_index(tokenized_items, ngram_size):
    ngram_index = {}
    for item_id, words in tokenized_items:
        size = min(ngram_size, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    return ngram_index


def find_ngram_matches(words, ngram_index):
    sizes = set(map(len, ngram_index))
    spans = [
        (start, start + size)
        for size in sizes
        for start in range(len(words) - size + 1)
    ]
    matches = [
        (start, end) for start, end in spans if tuple(words[start:end]) in ngram_index
    ]
    return sorted(matches), {
        item_id
        for start, end in matches
        for item_id in ngram_index[tuple(words[start:end])]
    }


@given(st.lists(WORD_LISTS, max_size=5), WORD_LISTS, st.integers(1, 5))
def test_automaton_matches_brute_force_ngram_search(texts, words, ngram_size):
    tokenized_items = [(str(i), text) for i, text in enumerate(texts)]
    longest, occurrences, item_ids = SuffixAutomaton.of(
        tokenized_items, ngram_size
    ).match(words)
    assert (sorted(occurrences), item_ids) == find_ngram_matches(
        words, build_ngram_index(tokenized_items, ngram_size)
    )
    substrings = [
        b"".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    ]
    assert longest == max(
        (len(s) for s in substrings if any(s in b"".join(text) for text in texts)),
        default=0,
    )


def test_query_matches_brute_force(spark, sample_dir):
    benchmark = read_table(sample_dir, "benchmark")
    ngram_index = build_ngram_index(
        [(str(row["item_id"]), tokenize(row["text"])) for row in benchmark], 13
    )
    expected = []
    for row in read_table(sample_dir, "documents"):
        words = tokenize(row["text"])
        matches, item_ids = find_ngram_matches(words, ngram_index)
        n_hit = len(
            {position for start, end in matches for position in range(start, end)}
        )
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                len(words),
                n_hit,
                len(item_ids),
                digest,
                0 < n_hit and 20 * n_hit >= len(words),
            )
        )
    assert any(row[-1] for row in expected)
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert_same_rows(result_df.drop("longest_match"), expected)
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("automaton_bytes", [10**6, 60])
def test_edge_cases_with_single_or_multiple_automata(spark, automaton_bytes):
    benchmark_df = items(
        spark,
        [
            (10, BENCHMARK_ITEM),
            (9, BENCHMARK_ITEM),
            (9, BENCHMARK_ITEM),
            (None, "Über-Kurz!"),
            (3, None),
            (4, " ... "),
        ],
    )
    item_prefix = " ".join(BENCHMARK_ITEM.split()[:12])
    texts = [
        None,
        "",
        item_prefix,
        f"é {BENCHMARK_ITEM.upper().replace(' ', ', ')} é",
        "Über kurz",
        f"{generate_text(1, 200_000)} {BENCHMARK_ITEM}",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*texts, BENCHMARK_ITEM, BENCHMARK_ITEM], [*range(6), None, None]
        ),
        "n_hit",
        "SPANS",
    )
    rows = find_overlap(
        docs_df, benchmark_df, OverlapLimits(automaton_bytes=automaton_bytes)
    ).collect()
    actual = {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in rows
    }
    assert actual == {
        0: (0, 0, [], False),
        1: (0, 0, [], False),
        2: (12, 0, [], False),
        3: (22, 20, ["10", "9"], True),
        4: (2, 2, [""], True),
        5: (200_020, 20, ["10", "9"], False),
        None: (20, 20, ["10", "9"], True),
    }
    assert len(rows) == 8 and preserves_conflicting_columns(rows)
    assert {row.doc_id: row.longest_match for row in rows}[2] == 12


def test_chunked_benchmark_gives_same_result_without_materializing_corpus(
    spark, sample_dir, as_if_large
):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    corpus_size, benchmark_size = (
        sum(len(row["text"] or "") for row in read_table(sample_dir, name))
        for name in ("documents", "benchmark")
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    bytes_before = get_parquet_size_bytes(checkpoint_dir)
    chunked_result = collect_by_doc_id(
        find_overlap(
            docs_df, benchmark_df, OverlapLimits(automaton_bytes=benchmark_size // 3)
        )
    )
    assert 0 < get_parquet_size_bytes(checkpoint_dir) - bytes_before < corpus_size / 10
    assert chunked_result == collect_by_doc_id(find_overlap(docs_df, benchmark_df))


def test_drops_contaminated_documents_and_removes_overlaps_below_threshold(spark):
    prefix = f"é {generate_text(2, 190)} "
    suffix = f". {generate_text(3, 190)}"
    texts = [
        prefix + BENCHMARK_ITEM + suffix,
        f"{generate_text(4, 380)} {BENCHMARK_ITEM}",
        generate_text(5, 30),
        None,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "n_hit", "spans"
    )
    decontaminated_df = decontaminate(docs_df, items(spark, [(1, BENCHMARK_ITEM)]))
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in collect_by_doc_id(decontaminated_df).items()
    } == {
        0: (prefix + suffix, len(prefix + suffix)),
        2: (texts[2], len(texts[2])),
        3: (None, None),
    }


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        decontaminate(
            create_documents_df(spark, [BENCHMARK_ITEM]), items(spark, [])
        ).count()
        == 1
    )
    assert (
        find_overlap(
            create_documents_df(spark, []), items(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
