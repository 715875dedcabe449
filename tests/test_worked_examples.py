"""Tests for report queries on small sales datasets with hand-calculated expected results."""

import hashlib
import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gatehouse.queries import gates, market, quality
from gatehouse.sources import tables
from tests.support import (
    assert_same_rows,
    collect_column_by_id,
    make_price_overrides,
    records,
)

CODE_LISTS = {
    "town": ["ANG MO KIO", "BEDOK"],
    "flat_type": ["3 ROOM"],
    "flat_model": ["IMPROVED"],
}
LATE_ARRIVAL = {"received_at": datetime(2016, 6, 1)}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on a data directory with one record per entry in ``overrides``."""

    def run_query(query, overrides):
        allowed_values = [
            {"field_name": name, "allowed_value": code}
            for name in CODE_LISTS
            for code in CODE_LISTS[name]
        ]
        pq.write_table(
            pa.Table.from_pylist(allowed_values), tmp_path / "allowed_values.parquet"
        )
        pq.write_table(
            records(spark, overrides).toArrow(), tmp_path / "resale_records.parquet"
        )
        return query(spark, str(tmp_path))

    return run_query


def make_sale(year, month, unit_price, area=100.0, **others):
    return {
        "month": date(year, month, 1),
        "floor_area_sqm": area,
        "resale_price": area * unit_price,
        **others,
    }


def sha256_hex(identifier):
    return hashlib.sha256(identifier.encode()).hexdigest()


def test_comparables_are_from_prior_six_months_and_within_ten_whole_sqm(run):
    sales = [
        make_sale(2012, 1, 1000, 90.0),
        make_sale(2012, 1, 9000, 89.9),
        make_sale(2012, 6, 3000, 110.9, street_name=" street 1"),
        make_sale(2012, 7, 4000),
        make_sale(2012, 8, 7000),
        *(make_sale(2012, month, 5000, street_name=None) for month in (6, 7)),
    ]
    unmatched_rows = [(record_id, 0, None, None) for record_id in (1, 2, 3, 6, 7)]
    assert_same_rows(
        run(market.comparable_sales, sales),
        [*unmatched_rows, (4, 2, 200_000.0, 2.0), (5, 2, 350_000.0, 2.0)],
    )


def test_price_rollup_includes_all_subtotals(run):
    cube_df = run(
        market.price_rollup,
        [
            make_sale(2012, 1, 1000),
            make_sale(2012, 2, 4000, 50.0),
            make_sale(2013, 1, 9000, town="Bedok"),
        ],
    )
    metrics_2012 = (2, 150_000.0, 150_000.0, 2000.0)
    metrics_2013 = (1, 900_000.0, 900_000.0, 9000.0)
    metrics = {
        (year, town): metrics_2012
        for year in (2012, None)
        for town in ("ANG MO KIO", None)
    }
    metrics |= {
        (year, town): metrics_2013 for year in (2013, None) for town in ("BEDOK", None)
    }
    metrics[None, None] = (3, 400_000.0, 200_000.0, 4800.0)
    assert_same_rows(
        cube_df,
        [
            (*key, flat_type, *metrics[key])
            for key in metrics
            for flat_type in ("3 ROOM", None)
        ],
    )


def test_price_trend_uses_calendar_month_windows(run):
    sales = [
        make_sale(2012, 1, 1000),
        make_sale(2012, 1, 3000),
        make_sale(2012, 3, 5000),
        make_sale(2012, 4, 7000),
        make_sale(2013, 1, 2500),
    ]
    assert_same_rows(
        run(market.town_price_trend, sales).drop("town"),
        [
            (date(2012, 1, 1), 2, 2000.0, 2000.0, None),
            (date(2012, 3, 1), 1, 5000.0, 3000.0, None),
            (date(2012, 4, 1), 1, 7000.0, 6000.0, None),
            (date(2013, 1, 1), 1, 2500.0, 2500.0, 1.25),
        ],
    )


def test_prices_by_decade_of_remaining_lease(run):
    price_by_lease_year = {1979.0: 4000, 1975.0: 6000, 1900.0: 2000, None: 4000}
    sales = [
        make_sale(2012, 1, unit_price, lease_commence_date=year)
        for year, unit_price in price_by_lease_year.items()
    ]
    expected = [(60, 2, 5000.0, 1.25), (0, 1, 2000.0, 0.5), (None, 1, 4000.0, 1.0)]
    assert_same_rows(
        run(market.price_by_remaining_lease, sales).drop("flat_type"), expected
    )


def test_robust_outliers_require_nonzero_median_absolute_deviation(run):
    sales = make_price_overrides(
        290_000.0, 300_000.0, 310_000.0, 320_000.0, 458_260.0, 10_000.0
    )
    sales += make_price_overrides(2e5, 2e5, 9e5, town="BEDOK")
    assert_same_rows(
        run(quality.robust_price_outliers, sales),
        [(5, 458_260.0, 310_000.0, 10_000.0, 10.0)],
    )


def test_only_well_formed_identifiers_are_recovered(run):
    audit_df = run(quality.hash_exposure_audit, [{}, {}, {"town": "YISHUN"}])
    assert_same_rows(
        audit_df,
        [(sha256_hex("S0192301A"), 2, "S0192301A"), (sha256_hex("S0192301Y"), 1, None)],
    )


def test_suggestions_have_max_edit_distance_of_two(run):
    town_overrides = [
        {"town": town} for town in ("bedok", " bedok", "BEDOC", "BEDOC", "BEXXX", None)
    ]
    assert_same_rows(
        run(
            quality.invalid_value_suggestions, [*town_overrides, {"flat_type": "3ROM"}]
        ),
        [
            ("town", " bedok", 1, "BEDOK", 0),
            ("town", "BEDOC", 2, "BEDOK", 1),
            ("town", "BEXXX", 1, None, None),
            ("flat_type", "3ROM", 1, "3 ROOM", 2),
        ],
    )


def test_join_fallback_for_large_code_lists_preserves_results(run, monkeypatch):
    monkeypatch.setattr(tables, "INLINE_CODE_VALUES", 2)
    sales = [{"town": "bedok"}, {"town": None}, {"flat_type": "3ROOM"}]
    assert collect_column_by_id(run(gates.validation_gate, sales), "fail_reason") == [
        None,
        "invalid_town;",
        "invalid_flat_type;",
    ]
    assert_same_rows(
        run(quality.invalid_value_suggestions, sales),
        [("flat_type", "3ROOM", 1, "3 ROOM", 1)],
    )


def test_lease_year_mode_breaks_ties_by_earliest_year(run):
    same_block_sales = [
        {"lease_commence_date": year} for year in (1980.0, 1979.0, 1980.0, 1979.0, None)
    ]
    other_block_sales = [{"block": None}, {"block": "7", "lease_commence_date": None}]
    conflicts_df = run(
        quality.block_lease_conflicts, same_block_sales + other_block_sales
    )
    assert_same_rows(
        conflicts_df,
        [(1, 1980.0, 1979.0, 2, 4), (3, 1980.0, 1979.0, 2, 4), (5, None, 1979.0, 2, 4)],
    )


def test_coverage_gaps_and_islands_span_reporting_period(run):
    sales = [
        make_sale(2012, 2, 1000),
        make_sale(2012, 2, 1000),
        make_sale(2012, 3, 1000),
        make_sale(2017, 1, 1000),
    ]
    assert_same_rows(
        run(quality.month_coverage_runs, sales).drop("flat_type"),
        [
            ("ANG MO KIO", date(2012, 1, 1), date(2012, 1, 1), 1, 0),
            ("ANG MO KIO", date(2012, 2, 1), date(2012, 3, 1), 2, 3),
            ("ANG MO KIO", date(2012, 4, 1), date(2016, 12, 1), 57, 0),
            ("BEDOK", date(2012, 1, 1), date(2016, 12, 1), 60, 0),
        ],
    )


def test_drift_equals_total_variation_distance(run):
    towns = {2012: ["A", "A", " a", "B"], 2013: ["A", None]}
    drift_df = run(
        quality.yearly_mix_drift,
        [make_sale(year, 1, 1000, town=town) for year in towns for town in towns[year]],
    )
    expected = [
        (2013, 1, 1, 0.5),
        (2014, 0, 2, None),
        (2015, 0, 0, None),
        (2016, 0, 0, None),
    ]
    assert_same_rows(
        drift_df.filter(F.col("column_name") == "town").drop("column_name"), expected
    )


def test_late_records_reclassify_existing_sales_as_duplicate_or_anomalous(run):
    initial_sales = [{}, {"block": "7", "resale_price": 900_000.0}, {"block": "8"}]
    late_sales = [
        {"resale_price": 230_001.0, **LATE_ARRIVAL},
        *({"block": f"L{i}", **LATE_ARRIVAL} for i in range(12)),
    ]
    expected = [(1, "cleaned", "duplicate"), (2, "cleaned", "anomalous")]
    assert_same_rows(
        run(quality.gate_outcome_changes, initial_sales + late_sales), expected
    )


def test_record_outcome_reports_first_failed_gate(run):
    sales = [
        {},
        {"town": "X"},
        {"floor_area_sqm": 19.0},
        {},
        *make_price_overrides(9_000.0, block="7"),
        {"street_name": "STREET 2"},
    ]
    assert_same_rows(
        run(quality.record_fates, sales),
        [
            (1, "hashed", None, sha256_hex("S0192301A")),
            (2, "failed_validation", "invalid_town;", None),
            (3, "failed_cleaning", "additional_cleaning_failed", None),
            (4, "failed_duplicates", "duplicate_key_lower_price", None),
            (5, "failed_anomalies", "anomalous_price", None),
            (6, "failed_transform_duplicates", "transform_duplicate_identifier", None),
        ],
    )


def test_late_records_add_withdraw_and_reassign_hashes(run):
    sales = [
        make_sale(2012, 1, 2300),
        make_sale(2012, 2, 2300),
        make_sale(2012, 3, 2300),
    ]
    sales += [
        make_sale(2012, 1, 2350, **LATE_ARRIVAL),
        make_sale(2012, 2, 4100, **LATE_ARRIVAL),
    ]
    assert_same_rows(
        run(quality.published_hash_changes, sales),
        [
            (sha256_hex("S0192301A"), 1, 4, "reassigned"),
            (sha256_hex("S0192302A"), 2, None, "withdrawn"),
            (sha256_hex("S0194102A"), None, 5, "added"),
        ],
    )


def test_proposes_corrections_for_injected_scale_errors_but_not_other_outliers(run):
    rng = random.Random(0)
    peer_sales = [
        make_sale(2012, 1, rng.gauss(6000, 500), rng.uniform(90, 110))
        for _ in range(200)
    ]
    scale_errors = [
        *make_price_overrides(6_150.0, 590_000_000.0, floor_area_sqm=100.0),
        *make_price_overrides(6_000_000.0, floor_area_sqm=1076.4),
    ]
    other_outliers = make_price_overrides(
        10_000.0, 11_000.0, 1_200_000.0, 0.0, None, floor_area_sqm=100.0
    )
    small_peer_group = make_price_overrides(
        230_000_000.0, *[225_000.0, 235_000.0] * 4, town="BEDOK"
    )
    corrections_df = run(
        quality.scale_error_corrections,
        scale_errors + small_peer_group + other_outliers + peer_sales,
    )
    assert_same_rows(
        corrections_df.select(
            "record_id", "field_name", "proposed_value", "peer_count"
        ),
        [
            (1, "resale_price", 615_000.0, 208),
            (2, "resale_price", 590_000.0, 208),
            (3, "floor_area_sqm", 100.0, 208),
            (3, "resale_price", 600_000.0, 208),
            (4, "resale_price", 230_000.0, 9),
        ],
    )
