from collections import Counter

import pytest

from gatehouse.llm import queries
from gatehouse.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpora import (
    create_documents_df,
    preserves_conflicting_columns,
    get_executed_plan,
    uses_python_execution,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("shards, size", [(1, 2), (7, 7), (3, 13), (64, 65_537)])
def test_slots_are_balanced_across_shards(shards, size):
    slot_counts = Counter(build_lookup_table(range(shards), size))
    assert set(slot_counts) == set(range(shards))
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_removing_shard_reassigns_few_slots_of_remaining_shards():
    before = build_lookup_table(range(64))
    after = build_lookup_table([shard for shard in reversed(range(64)) if shard != 17])
    assert sum(old != new for old, new in zip(before, after) if old != 17) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, size", [(3, 15), (3, 1), (0, 13), (14, 13), (3, 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_parameters(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), size)


def test_query_assigns_shards_without_python_execution_or_shuffle(spark, sample_dir):
    sharded_df = queries.document_shards(spark, sample_dir)
    lookup_table = build_lookup_table(queries.TRAINING_SHARDS)
    assert not uses_python_execution(
        sharded_df
    ) and "hashpartitioning" not in get_executed_plan(sharded_df)
    assert all(row.shard == lookup_table[row.slot] for row in sharded_df.collect())
    assert_same_rows(
        sharded_df.drop("slot", "shard"),
        spark.read.parquet(f"{sample_dir}/documents.parquet"),
    )


def test_shards_and_writes_edge_case_rows(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [None, "", "x" * 10**6, "a", "b"], [1, 1, -2, None, None]
        ),
        "shard",
    )
    sharded_df = assign_shards(docs_df, [4, 9, 11], table_size=13)
    rows = sharded_df.collect()
    assert len(rows) == 5 and preserves_conflicting_columns(rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == 3 and {
        row.shard for row in rows
    } <= {4, 9, 11}
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/shards"), rows)


def test_empty_input(spark):
    assert assign_shards(create_documents_df(spark, []), range(4)).collect() == []
