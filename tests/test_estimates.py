"""Tests that validate sketch estimates and samples against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from gatehouse.quality.estimates import estimate_distinct, estimate_frequent_streets
from gatehouse.quality.validation import sample_rejects
from gatehouse.queries import quality
from gatehouse.queries.gates_sql import VALIDATION_GATE
from gatehouse.queries.market_sql import PLAUSIBLE_SALES
from gatehouse.schema import BUSINESS_KEY, SALE_COLUMNS
from gatehouse.sources.tables import load_policy, load_records
from tests.support import assert_same_rows, read_rows, run_sql, normalize_value


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.03 * exact, 1)


def test_approx_distinct_counts(spark, data_dir):
    rows = read_rows(data_dir, "resale_records")
    exact_counts = {
        column: len({row[column] for row in rows} - {None}) for column in SALE_COLUMNS
    }
    for subject, columns in (
        ("business_key", BUSINESS_KEY),
        ("whole_sale", SALE_COLUMNS),
    ):
        exact_counts[subject] = len(
            {tuple(row[column] for column in columns) for row in rows}
        )
    estimates = quality.approx_distinct_counts(spark, data_dir).collect()
    assert_same_rows(
        (row[:2] for row in estimates),
        [(subject, len(rows)) for subject in exact_counts],
    )
    assert all(
        is_within_tolerance(row.distinct_estimate, exact_counts[row.subject])
        for row in estimates
    )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, sample_dir):
    sales_df = load_records(spark, sample_dir)
    duplicated_df = sales_df.union(sales_df).repartition(5)
    assert_same_rows(
        estimate_distinct(duplicated_df).drop("row_count"),
        estimate_distinct(sales_df).drop("row_count"),
    )


def test_approx_price_quantiles(spark, data_dir):
    prices_by_town = defaultdict(list)
    for sale in run_sql(f"{PLAUSIBLE_SALES} ORDER BY unit_price", data_dir).to_pylist():
        for town in (sale["town"], None):
            prices_by_town[town].append(sale["unit_price"])
    estimates = quality.approx_price_quantiles(spark, data_dir).collect()
    assert Counter(row.town for row in estimates) == dict.fromkeys(prices_by_town, 5)
    for town, percentile, sale_count, estimate in estimates:
        prices = prices_by_town[town]
        assert sale_count == len(prices) and prices[0] <= estimate <= prices[-1]
        assert (
            bisect_left(prices, estimate) <= (percentile / 100 + 0.003) * sale_count + 1
        )
        assert (
            bisect_right(prices, estimate)
            >= (percentile / 100 - 0.003) * sale_count - 1
        )


def test_mergeable_building_counts(spark, data_dir):
    towns = load_policy(spark, data_dir).towns
    buildings_by_group = defaultdict(list)
    for row in read_rows(data_dir, "resale_records"):
        month = row["month"]
        town = (row["town"] or "").upper()
        building = normalize_value(row["street_name"]), normalize_value(row["block"])
        if (
            month
            and 2012 <= month.year <= 2016
            and town in towns
            and None not in building
        ):
            for period in (f"{month:%Y-%m}", f"{month:%Y}", "all"):
                buildings_by_group[town, period].append(building)
    estimates = quality.mergeable_building_counts(spark, data_dir).collect()
    assert_same_rows(
        (row[:3] for row in estimates),
        [(*key, len(buildings)) for key, buildings in buildings_by_group.items()],
    )
    assert all(
        is_within_tolerance(
            row.building_estimate, len(set(buildings_by_group[row.town, row.period]))
        )
        for row in estimates
    )


def assert_frequent_item_estimates(estimates, exact_counts):
    total = exact_counts.total()
    estimated_counts = {
        (row.town, row.street_name): row.record_estimate for row in estimates
    }
    assert len(estimated_counts) == len(estimates) and {
        row.total_records for row in estimates
    } == {total}
    assert {street for street, n in exact_counts.items() if n >= 0.002 * total} <= set(
        estimated_counts
    )
    for street, estimate in estimated_counts.items():
        assert (
            exact_counts[street] >= 0.001 * total
            and abs(estimate - exact_counts[street]) <= 0.0005 * total
        )


def test_frequent_streets(spark, data_dir):
    streets = (
        (normalize_value(row["town"]), normalize_value(row["street_name"]))
        for row in read_rows(data_dir, "resale_records")
    )
    assert_frequent_item_estimates(
        quality.frequent_streets(spark, data_dir).collect(),
        Counter(s for s in streets if None not in s),
    )


def test_frequent_streets_when_cardinality_exceeds_sketch_capacity(spark):
    street_id = F.when(
        F.col("id") % 4 == 0, F.floor(F.sqrt(F.col("id") % 40_000))
    ).otherwise(-F.col("id"))
    street_columns = {"town": F.lit("BEDOK"), "street_name": street_id.cast("string")}
    sales_df = (
        spark.range(400_000, numPartitions=6).withColumns(street_columns).drop("id")
    )
    assert_frequent_item_estimates(
        estimate_frequent_streets(sales_df).collect(),
        Counter(zip(*sales_df.toArrow().to_pydict().values())),
    )


def test_reject_review_sample(spark, data_dir):
    reasons_by_id = {
        row["record_id"]: row["fail_reason"]
        for row in run_sql(VALIDATION_GATE, data_dir).to_pylist()
    }
    reason_counts = Counter(filter(None, reasons_by_id.values()))
    sample = quality.reject_review_sample(spark, data_dir).collect()
    expected = [
        (reason, i + 1, count)
        for reason, count in reason_counts.items()
        for i in range(min(count, 5))
    ]
    assert_same_rows((row[:3] for row in sample), expected)
    assert all(reasons_by_id[row.record_id] == row.fail_reason for row in sample)
    assert len({row.record_id for row in sample}) == len(sample)


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    rejects_df = spark.range(20_000).select(
        F.col("id").alias("record_id"), F.floor(F.col("id") / 10).alias("fail_reason")
    )
    sample = set(sample_rejects(rejects_df, seed=1).collect())
    assert sample == set(sample_rejects(rejects_df.repartition(3), seed=1).collect())
    assert sample != set(sample_rejects(rejects_df, seed=2).collect())
    assert all(
        900 < count < 1100
        for count in Counter(row.record_id % 10 for row in sample).values()
    )
