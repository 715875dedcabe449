"""Tests that jobs and persisted tables rank, shuffle and write only the necessary rows."""

import pytest
from pyspark.sql import functions as F

from gatehouse.incremental import merge
from gatehouse.operators import duplicates, profile, sieve
from gatehouse.runtime.session import setting
from tests.support import (
    assert_same_rows,
    collect_column_by_id,
    make_price_overrides,
    records,
)

DISTINCT_SALES = [{"block": str(number)} for number in range(100, 300)]


@pytest.fixture
def rows_given_to(monkeypatch):
    """Return a helper that spies on a function and records each call's input row count in a list."""

    def spy_on(module, function_name):
        row_counts = []
        original = getattr(module, function_name)

        def wrapper(df, *args):
            row_counts.append(df.count())
            return original(df, *args)

        monkeypatch.setattr(module, function_name, wrapper)
        return row_counts

    return spy_on


@pytest.mark.parametrize("pages", [sieve.PAGES, 1], ids=["roomy", "crowded"])
def test_bounded_duplicate_key_filter_has_no_false_negatives(spark, monkeypatch, pages):
    monkeypatch.setattr(sieve, "PAGES", pages)
    df = spark.range(5000).withColumn("key", F.nullif(F.col("id") % 4000, F.lit(0)))
    duplicate_filter = sieve.Sieve.of_repeated(["key"], df).staged()
    assert duplicate_filter.pages.count() <= pages
    assert duplicate_filter.missed(df).filter("id % 4000 < 1000").isEmpty()
    assert_same_rows(duplicate_filter.caught(df).union(duplicate_filter.missed(df)), df)


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(config_key)
    first_context = setting(spark, config_key, "9")
    first_context.__enter__()
    with setting(spark, config_key, "9"):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "9"
    assert spark.conf.get(config_key) == original_value


def test_retraction_recomputes_only_affected_keys(spark, tmp_path, rows_given_to):
    faulty_df = records(
        spark, make_price_overrides(300_000.0, block="100"), first_id=301
    )
    table = merge.HighestPriceTable(spark, str(tmp_path))
    table.merge(records(spark, DISTINCT_SALES))
    table.merge(
        faulty_df.union(
            records(spark, make_price_overrides(300_000.0, block="101"), first_id=302)
        )
    )
    ranked_row_counts = rows_given_to(merge, "winning_records")
    assert_same_rows(
        table.retract(faulty_df), [(301, 300_000.0, 1, 230_000.0, 1, "reinstated")]
    )
    assert table.retract(faulty_df).isEmpty()
    assert ranked_row_counts == [2, 0]
    assert collect_column_by_id(table.winners(), "record_id") == [
        1,
        *range(3, 201),
        302,
    ]
    assert collect_column_by_id(table.losers(), "record_id") == [2]
    assert table.merge(faulty_df)


def test_merge_ranks_only_records_with_duplicate_keys(spark, tmp_path, rows_given_to):
    ranked_row_counts = rows_given_to(merge, "winning_records")
    table = merge.HighestPriceTable(spark, str(tmp_path))
    table.merge(records(spark, DISTINCT_SALES[:100]))
    next_batch_df = records(
        spark,
        [*DISTINCT_SALES[100:], *make_price_overrides(300_000.0, block="100")],
        first_id=101,
    )
    assert table.merge(next_batch_df) and not table.merge(next_batch_df)
    assert ranked_row_counts == [0, 2]
    expected = [*((record_id, 1) for record_id in range(2, 201)), (201, 2)]
    assert_same_rows(table.winners().select("record_id", "records_seen"), expected)
    assert collect_column_by_id(table.losers(), "record_id") == [1]


def test_key_deduplication_ranks_only_sales_with_duplicate_keys(spark, rows_given_to):
    ranked_row_counts = rows_given_to(duplicates, "keep_first")
    result = duplicates.reject_duplicate_keys(
        records(
            spark, [*make_price_overrides(None, 5.0, 5.0, block=None), *DISTINCT_SALES]
        )
    )
    assert ranked_row_counts == [3]
    assert collect_column_by_id(result.rejected, "record_id") == [1, 3]
    assert collect_column_by_id(result.passed, "record_id") == [2, *range(4, 204)]


def test_profile_compares_only_candidate_duplicates(spark, rows_given_to):
    compared_row_counts = rows_given_to(profile, "_with_copies")
    sales_df = records(spark, [*DISTINCT_SALES, *[{"block": None}] * 3]).select(
        "town", "block"
    )
    stats_df = profile.profile(sales_df).select(
        "row_count", "duplicate_rows", "null_count", "distinct_count"
    )
    assert compared_row_counts == [3]
    assert_same_rows(stats_df, [(203, 2, 0, 1), (203, 2, 3, 200)])


def test_identifier_deduplication_ranks_only_highest_prices(spark, rows_given_to):
    ranked_row_counts = rows_given_to(duplicates, "keep_first")
    overrides = [
        *make_price_overrides(None, None, block=None),
        *make_price_overrides(500.0, 500.0, None, *map(float, range(100))),
    ]
    result = duplicates.reject_duplicate_identifiers(
        records(spark, overrides).withColumn("resale_identifier", F.col("block"))
    )
    assert ranked_row_counts == [4]
    assert collect_column_by_id(result.passed, "record_id") == [1, 3]
    assert (
        collect_column_by_id(result.rejected, "fail_reason")
        == ["transform_duplicate_identifier"] * 103
    )
