"""Tests for clustering, iterative sigma clipping and the price index against brute-force implementations."""

import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, count
from os.path import commonprefix

import numpy as np
import pandas as pd

from gatehouse.market.repeat_sales import FLAT_KEY, compute_price_index
from gatehouse.quality.linkage import (
    CHUNK_LENGTH,
    cluster_near_duplicates,
    cluster_street_spellings,
)
from gatehouse.quality.outliers import sigma_clip_prices
from gatehouse.queries import market, quality
from gatehouse.queries.market_sql import FLAT_SALES
from gatehouse.schema import SALE_COLUMNS
from tests.support import (
    assert_same_rows,
    collect_column_by_id,
    clusters_of,
    make_price_overrides,
    read_rows,
    records,
    run_sql,
    normalize_value,
)


def read_normalized_records(data_dir):
    return [
        {name: normalize_value(value) for name, value in row.items()}
        for row in read_rows(data_dir, "resale_records")
    ]


def is_one_edit_apart(a, b):
    prefix_len = len(commonprefix([a, b]))
    return a != b and any(
        a[prefix_len + i :] == b[prefix_len + j :] for i, j in ((1, 1), (0, 1), (1, 0))
    )


def test_near_duplicate_clusters_match_pairwise_comparison(
    spark, awkward_dir, as_if_large
):
    rows = read_normalized_records(awkward_dir)
    value_codes = defaultdict(count().__next__)
    encoded_rows = np.array(
        [[value_codes[row[name]] for name in SALE_COLUMNS] for row in rows]
    )
    edges = (
        (rows[i]["record_id"], rows[j]["record_id"])
        for i in range(len(rows))
        for j in np.flatnonzero((encoded_rows[:i] != encoded_rows[i]).sum(axis=1) <= 1)
    )
    expected = [
        (node, min(cluster), len(cluster))
        for node, cluster in clusters_of(edges).items()
    ]
    assert_same_rows(quality.near_duplicate_clusters(spark, awkward_dir), expected)


def test_swapped_column_values_count_as_two_differences(spark):
    swapped_df = records(
        spark,
        [{"block": "X", "street_name": None}, {"block": None, "street_name": "X"}],
    )
    assert cluster_near_duplicates(swapped_df).isEmpty()


def test_street_spelling_clusters_match_pairwise_comparison(spark, data_dir):
    rows = [
        row
        for row in read_normalized_records(data_dir)
        if None not in (row["town"], row["street_name"])
    ]
    counts = Counter((row["town"], row["street_name"]) for row in rows)
    streets_by_block = defaultdict(set)
    for row in rows:
        if row["block"] is not None:
            streets_by_block[row["town"], row["block"]].add(
                (row["town"], row["street_name"])
            )
    pairs = (
        pair
        for streets in streets_by_block.values()
        for pair in combinations(streets, 2)
    )
    clusters = clusters_of((a, b) for a, b in pairs if is_one_edit_apart(a[1], b[1]))

    def build_expected_row(street):
        cluster = clusters.get(street, {street})
        return (
            *street,
            counts[street],
            min(cluster, key=lambda candidate: (-counts[candidate], candidate))[1],
            len(cluster),
        )

    assert_same_rows(
        quality.street_spelling_clusters(spark, data_dir),
        map(build_expected_row, counts),
    )


def test_single_edit_is_detected_at_every_position_in_long_name(spark):
    name = "".join(chr(0x4E00 + position) for position in range(2 * CHUNK_LENGTH))
    positions = range(len(name))
    single_edits = [
        name[:i] + replacement + name[i + 1 :]
        for i in positions
        for replacement in ("", "X")
    ]
    single_edits += [name[:i] + "X" + name[i:] for i in range(len(name) + 1)]
    transpositions = [
        name[:i] + name[i + 1] + name[i] + name[i + 2 :] for i in positions[:-1]
    ]
    # Put each variant in its own town so that transitive matches cannot hide a missed direct match.
    overrides = [
        {"town": f"{i}", "street_name": s}
        for i, variant in enumerate(single_edits + transpositions)
        for s in (name, variant)
    ]
    cluster_sizes = {
        int(row.town): row.spellings
        for row in cluster_street_spellings(records(spark, overrides)).collect()
    }
    assert cluster_sizes == dict(
        enumerate([2] * len(single_edits) + [1] * len(transpositions))
    )


def test_repeated_outlier_clipping_matches_python_reference(spark, data_dir):
    prices_by_group = defaultdict(dict)
    for row in read_normalized_records(data_dir):
        if (row["resale_price"] or 0) > 10_000 and None not in (
            row["flat_type"],
            row["town"],
        ):
            prices_by_group[row["flat_type"], row["town"]][row["record_id"]] = row[
                "resale_price"
            ]
    expected = []
    for remaining in prices_by_group.values():
        for iteration in count(1):
            mean, stddev = statistics.mean(remaining.values()), len(
                remaining
            ) > 1 and statistics.stdev(remaining.values())
            outlier_ids = [
                record_id
                for record_id, price in remaining.items()
                if stddev and abs(price - mean) > 3 * stddev
            ]
            if not outlier_ids:
                break
            expected += [
                (record_id, remaining.pop(record_id), iteration)
                for record_id in outlier_ids
            ]
        expected += [(record_id, price, None) for record_id, price in remaining.items()]
    assert_same_rows(quality.repeated_outlier_clipping(spark, data_dir), expected)


def test_sigma_clipping_detects_outliers_across_magnitudes(spark):
    inlier_prices = [300_000.0, 300_000.01] * 10
    clipped_df = sigma_clip_prices(
        records(spark, make_price_overrides(1e18, 1e12, 1e7, 300_001.0, *inlier_prices))
    )
    assert collect_column_by_id(clipped_df, "removed_in_round") == [1, 2, 3, 4] + [
        None
    ] * len(inlier_prices)


def test_repeat_sales_index_matches_dense_least_squares(spark, data_dir):
    sales_pdf = run_sql(FLAT_SALES, data_dir).to_pandas()
    sales_pdf = sales_pdf[sales_pdf.duplicated(list(FLAT_KEY), keep=False)]
    month_dummies = pd.get_dummies(sales_pdf.month, dtype=float)
    regression_pdf = month_dummies.assign(log_price=np.log(sales_pdf.resale_price))
    demeaned_pdf = regression_pdf - regression_pdf.groupby(
        sales_pdf.groupby(list(FLAT_KEY)).ngroup()
    ).transform("mean")
    month_effects = np.linalg.lstsq(demeaned_pdf.iloc[:, 1:-1], demeaned_pdf.log_price)[
        0
    ]
    expected = zip(
        month_dummies.columns,
        month_dummies.sum().astype(int),
        100 * np.exp([0, *month_effects]),
    )
    assert_same_rows(market.repeat_sales_index(spark, data_dir), expected)


def test_months_disconnected_from_base_month_have_null_index(spark):
    sales = [
        ("A", 1, 200_000.0),
        ("A", 3, 220_000.0),
        ("B", 3, 300_000.0),
        ("B", 5, 150_000.0),
    ]
    sales += [("C", 2, 250_000.0), ("C", 4, 260_000.0), ("sold once", 6, 300_000.0)]
    overrides = [
        {"block": block, "month": date(2012, month, 1), "resale_price": price}
        for block, month, price in sales
    ]
    expected = [(1, 1, 100.0), (2, 1, None), (3, 2, 110.0), (4, 1, None), (5, 1, 55.0)]
    assert_same_rows(
        compute_price_index(records(spark, overrides)),
        [(date(2012, month, 1), *rest) for month, *rest in expected],
    )
