import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatehouse.llm import queries, substring_dedup
from gatehouse.llm.passages import Passage, PassageBatch
from gatehouse.llm.substring_dedup import SubstringDedupSettings, deduplicate_substrings
from gatehouse.llm.suffix_array import DIFFERENCE_COVER, PERIOD, iter_suffix_buckets
from tests.llm.corpora import (
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 40, b"\0" * 70, bytes(range(45))]),
    max_size=14,
)


def brute_force_deduplicate(rows, min_bytes=50):
    """Yield the ID, original bytes, removed spans and retained bytes for each ``(doc_id, text)`` pair."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            first_doc_ids.setdefault(data[start : start + min_bytes], doc_id)
    for doc_id, data in rows:
        removed_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - min_bytes + 1):
            if first_doc_ids[data[start : start + min_bytes]] < doc_id:
                removed_mask[start : start + min_bytes] = b"\1" * min_bytes
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", removed_mask)
        )
        yield doc_id, data, [
            run.span() for run in re.finditer(b"\1+", removed_mask)
        ], kept_bytes


def assert_equals_brute_force(spark, texts, ids, dedup_settings):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids), "removed"
    )
    rows = deduplicate_substrings(docs_df, dedup_settings).collect()
    actual = [
        (
            row.doc_id,
            (row.text or "").encode(),
            list(map(tuple, row.removed)),
            row.kept_bytes,
        )
        for row in rows
    ]
    assert_same_rows(
        actual, brute_force_deduplicate(zip(ids, texts), dedup_settings.min_bytes)
    )
    assert preserves_conflicting_columns(rows) and any(row.removed for row in rows)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 200))
def test_concatenated_buckets_equal_suffix_array(chunks, bucket_size):
    data = b"".join(chunks)
    buckets = iter_suffix_buckets(data, np.ones(len(data), bool), bucket_size)
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_duplicates_within_task_emit_anchors_once():
    data = generate_text(1, 100).encode()
    no_anchors = np.empty(0, np.int64)
    _, single_copy_anchors = PassageBatch([Passage(0, 0, 0, 0, data)], 50).settle(
        no_anchors
    )
    spans, multi_copy_anchors = PassageBatch(
        [Passage(0, i, i, 0, data) for i in range(300)], 50
    ).settle(no_anchors)
    assert multi_copy_anchors.tolist() == single_copy_anchors.tolist()
    assert sorted(spans["doc_id"]) == list(range(1, 300))


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, data, spans, kept_bytes in brute_force_deduplicate(rows)
    ]
    assert_same_rows(queries.repeated_substrings(spark, sample_dir), expected)


def test_edge_case_rows_match_brute_force(spark):
    passage = generate_text(1, 30)
    long_text = generate_text(2, 60_000)
    rows = [
        (7, None),
        (8, ""),
        (-5, f"{passage} {passage}"),
        (1, passage[:49]),
        (2, passage[:50]),
        (2, passage[:50]),
        (2, generate_text(3, 20)),
        (2, generate_text(3, 30)),
        (None, passage),
        (None, generate_text(4, 20)),
        (9, generate_text(4, 20)),
        (10, "é" * 30 + "ä"),
        (11, "x" + "é" * 30 + "ö"),
        (12, "\0" * 5000),
        (13, "\0" * 60),
        (20, long_text),
        (21, f"{long_text[:200_000]}#{passage}#{long_text[200_000:]}"),
    ]
    ids, texts = zip(*rows)
    assert_equals_brute_force(
        spark, texts, ids, SubstringDedupSettings(block_bytes=50_000)
    )


def test_handles_skew_from_frequent_passage_and_phrase_with_small_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "SAMPLE_STEP", 2)
    monkeypatch.setattr(substring_dedup, "CROWDED_IN_SAMPLE", 5)
    rng = random.Random(0)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    texts = [
        generate_noise()
        + rng.choice([generate_text(1, 20), "all rights here", ""])
        + generate_noise()
        for _ in range(600)
    ]
    ids = rng.sample(range(10_000), len(texts))
    assert_equals_brute_force(
        spark, texts, ids, SubstringDedupSettings(min_bytes=21, block_bytes=900)
    )


def test_empty_input_and_short_texts(spark):
    assert deduplicate_substrings(create_documents_df(spark, [])).collect() == []
    assert [
        row.kept_bytes
        for row in deduplicate_substrings(
            create_documents_df(spark, ["ab", "ab"])
        ).collect()
    ] == [b"ab", b"ab"]


def test_rejects_min_bytes_below_lower_bound():
    with pytest.raises(ValueError, match="at least 16"):
        SubstringDedupSettings(min_bytes=15)
