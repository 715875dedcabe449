"""Tests for the correctness and partition balance of skew-resistant operators."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatehouse.operators import quantiles
from gatehouse.operators.components import connected_components, build_group_edges
from gatehouse.operators.duplicates import keep_first
from gatehouse.operators.lookup import Lookup, attach
from gatehouse.operators.ordering import (
    ascending,
    head,
    sort_and_checkpoint,
    tail,
    with_global_row_number,
)
from gatehouse.operators.skew import find_hot_keys
from gatehouse.runtime.actions import create_small_dataframe
from tests.support import assert_same_rows, clusters_of

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """A third of the rows are exact duplicates with a null key. All other keys have one or two rows."""
    has_key = F.col("id") % 3 > 0
    return spark.range(ROW_COUNT, numPartitions=32).select(
        F.when(has_key, F.floor(F.col("id") / 2)).alias("key"),
        F.when(has_key, F.col("id")).otherwise(0).alias("value"),
    )


def get_max_task_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_detects_only_the_hot_key(skewed):
    assert len(find_hot_keys(skewed, ["key"]).pieces) == 1
    assert not find_hot_keys(skewed.dropna(), ["key"])


def test_salt_is_independent_of_row_order_for_task_retries(skewed):
    salt = find_hot_keys(skewed, ["key"]).salt(skewed)
    reordered_df = skewed.sortWithinPartitions(F.desc("value"))
    assert_same_rows(
        reordered_df.withColumn("salt", salt), skewed.withColumn("salt", salt)
    )


def test_keep_first_spreads_hot_key_across_partitions(skewed, as_if_large):
    result = keep_first(skewed, ["key"], [F.desc("value")], "outranked")
    assert_same_rows(result.passed, skewed.groupBy("key").agg(F.max("value")))
    assert_same_rows(result.rows.drop("fail_reason"), skewed)
    assert get_max_task_share(result.rows) < 0.2


def test_large_lookup_spreads_hot_key_across_partitions(skewed, as_if_large):
    size_lookup = Lookup(skewed.groupBy("key").agg(F.count("*").alias("size")), ["key"])
    assert not size_lookup.fits_in_memory
    joined_df = size_lookup.attach(skewed)
    assert (
        joined_df.groupBy("key", "size")
        .count()
        .filter("size IS DISTINCT FROM count")
        .isEmpty()
    )
    assert get_max_task_share(joined_df) < 0.25


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_lookup_join_types(spark, skewed, configure, limit):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    labels_df = create_small_dataframe(
        spark, [(None, "none"), (1, "one"), (-5, "unused")], "key long, label string"
    )
    match_count = ROW_COUNT // 3 + 1
    counts = {
        how: attach(skewed, labels_df, ["key"], how).count()
        for how in ("left", "inner", "semi", "anti")
    }
    assert counts == {
        "left": ROW_COUNT,
        "inner": match_count,
        "semi": match_count,
        "anti": ROW_COUNT - match_count,
    }


def test_lookup_size_is_based_on_content_not_file_size(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    assert Lookup(spark.range(1000), ["id"]).fits_in_memory
    assert not Lookup(
        spark.range(1000).withColumn("note", F.repeat(F.lit("x"), 2000)), ["id"]
    ).fits_in_memory


def test_global_row_number_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(ROW_COUNT).withColumn(
        "key", F.when(F.col("id") % 3 > 0, -F.col("id"))
    )
    sorted_df = sort_and_checkpoint(df, ascending(["key", "id"]))
    expected = sorted(
        range(ROW_COUNT),
        key=lambda row_id: (row_id % 3 == 0, -row_id if row_id % 3 else row_id),
    )
    assert_same_rows(
        with_global_row_number(sorted_df, "position").select("position", "id"),
        enumerate(expected, 1),
    )
    assert get_max_task_share(sorted_df) < 0.2


def test_head_and_tail_sort_text_by_code_point_with_nulls_last(spark):
    blocks_df = create_small_dataframe(
        spark, [["2"], [None], ["10A"], ["10"]], "block string"
    )
    assert_same_rows(head(blocks_df, ["block"], 3), [(1, "10"), (2, "10A"), (3, "2")])
    assert_same_rows(tail(blocks_df, ["block"], 2), [(1, "2"), (2, None)])
    assert_same_rows(tail(blocks_df, ["block"], 9), head(blocks_df, ["block"], 9))


@pytest.mark.parametrize(
    "direct_limit",
    [quantiles.DIRECT_ORDERING_LIMIT, 0],
    ids=["coarse bands", "fine bands"],
)
def test_quantiles_match_numpy(spark, monkeypatch, direct_limit):
    monkeypatch.setattr(quantiles, "DIRECT_ORDERING_LIMIT", direct_limit)
    rng = random.Random(0)
    groups = {
        "four": [1.0, 2.0, 3.0, 4.0],
        "one": [-7.5],
        "narrow": [300_000 + rng.random() / 1000 for _ in range(500)],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)
        ],
        None: [0.0, -0.0, 5e-324, -5e-324, 1.0, -1.0, 0.5],
    }
    rows = [
        (group, value, rng.randint(1, 3))
        for group, values in groups.items()
        for value in values
    ]
    df = create_small_dataframe(
        spark,
        [*rows, ("four", None, 9), ("empty", None, 1)],
        "label string, x double, times long",
    )
    probabilities = {"least": 0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1}

    weighted_groups = defaultdict(list)
    for group, value, frequency in rows:
        weighted_groups[group] += [value] * frequency
    for weight_col, values in ((None, groups), ("times", weighted_groups)):
        expected = [
            (group, *np.quantile(values[group], list(probabilities.values())).tolist())
            for group in values
        ]
        assert_same_rows(
            quantiles.compute_exact_quantiles(
                df, ["label"], "x", probabilities, weight_col
            ),
            expected,
            1e-13,
        )


def test_connected_components_on_long_chain_star_and_sparse_graph(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(3000)]
    edges += [(10_000, node) for node in range(10_001, 12_000)]
    edges += [
        (rng.randrange(20_000, 22_000), rng.randrange(20_000, 22_000))
        for _ in range(900)
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_small_dataframe(spark, edges, "node long, other long")
    ).collect():
        nodes_by_component[component].add(node)
    expected = {cluster for cluster in clusters_of(edges).values() if len(cluster) > 1}
    assert set(map(frozenset, nodes_by_component.values())) == expected


def test_group_edges_connect_each_member_to_its_hub(spark):
    hub_by_node = {0: 0, 1: 1, 2: 1, 3: 1} | dict.fromkeys(range(4, 3000), 4)
    members_df = create_small_dataframe(
        spark, hub_by_node.items(), "node long, key long"
    )
    assert_same_rows(
        build_group_edges(members_df, ["key"]),
        [(node, hub) for node, hub in hub_by_node.items() if node != hub],
    )
