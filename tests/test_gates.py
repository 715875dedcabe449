from datetime import date

import pytest
from pyspark.sql import functions as F

from gatehouse.operators.anomalies import (
    compute_price_statistics,
    reject_anomalous_prices,
)
from gatehouse.operators.duplicates import (
    reject_duplicate_identifiers,
    reject_duplicate_keys,
)
from gatehouse.operators.identifiers import (
    replace_identifier_with_hash,
    with_identifier,
)
from gatehouse.operators.row_gates import clean, validate, with_remaining_lease
from gatehouse.policy import Policy
from gatehouse.sources.tables import load_records
from tests.support import (
    assert_same_rows,
    collect_column_by_id,
    make_price_overrides,
    records,
)


def rejected_ids(result):
    return collect_column_by_id(result.rejected, "record_id")


def test_validation_reports_all_failed_rules(spark):
    cases = [
        ({}, None),
        (
            {"town": "bedok", "storey_range": "09 TO 01", "month": date(2016, 12, 31)},
            None,
        ),
        ({"storey_range": "01 TO 03\n"}, None),
        ({"month": date(2011, 12, 1)}, "invalid_date;"),
        ({"month": date(2017, 1, 1)}, "invalid_date;"),
        ({"town": " BEDOK"}, "invalid_town;"),
        (
            {"flat_type": "6 ROOM", "flat_model": "Castle"},
            "invalid_flat_type;invalid_flat_model;",
        ),
        *(
            ({"storey_range": text}, "invalid_storey_range;")
            for text in ("1 TO 3", "01 to 03", "01 TO 03\r")
        ),
        (
            dict.fromkeys(["month", "town", "flat_type", "flat_model", "storey_range"]),
            "invalid_date;invalid_town;invalid_flat_type;invalid_flat_model;invalid_storey_range;",
        ),
    ]
    sales_df = records(spark, [override for override, _ in cases])
    result = validate(sales_df)
    assert collect_column_by_id(result.rows, "fail_reason") == [
        reason for _, reason in cases
    ]
    assert_same_rows(result.rows.drop("fail_reason"), sales_df)


def test_empty_code_list_rejects_all_rows(spark):
    assert collect_column_by_id(
        validate(records(spark, [{}]), Policy(towns=())).rows, "fail_reason"
    ) == ["invalid_town;"]


def test_cleaning_bounds_are_inclusive(spark):
    area_overrides = [
        {"floor_area_sqm": area}
        for area in (20.0, 400.0, 19.9, 400.1, None, float("nan"))
    ]
    result = clean(
        records(
            spark, area_overrides + make_price_overrides(0.01, 0.0, None, float("inf"))
        )
    )
    assert rejected_ids(result) == [3, 4, 5, 6, 8, 9, 10]


def test_cleaning_normalizes_unknown_columns(spark):
    sales_df = records(spark, [{"block": "  "}]).withColumn(
        "agent.name", F.lit("\xa0tan  lee ")
    )
    (sale,) = clean(sales_df).passed.collect()
    assert (sale["agent.name"], sale.block, sale.flat_model) == (
        "TAN  LEE",
        "",
        "IMPROVED",
    )


def test_remaining_lease(spark):
    cases = [
        (1979.0, date(2012, 1, 1), "66 Years 0 Months"),
        (1979.9, date(2012, 2, 1), "65 Years 11 Months"),
        (1986.0, date(2016, 12, 1), "68 Years 1 Months"),
        (1913.0, date(2012, 1, 1), "0 Years 0 Months"),
        (79.0, date(2012, 1, 1), "0 Years 0 Months"),
        (2018.0, date(2012, 2, 1), "104 Years 12 Months"),
        (19790.0, date(2012, 1, 1), None),
        (-98.5, date(2012, 1, 1), None),
        (None, date(2012, 1, 1), None),
        (1979.0, None, None),
    ]
    sales_df = records(
        spark,
        [{"lease_commence_date": year, "month": month} for year, month, _ in cases],
    )
    lease_df = with_remaining_lease(sales_df.withColumn("remaining_lease", F.lit("70")))
    assert collect_column_by_id(lease_df, "remaining_lease") == [
        expected for *_, expected in cases
    ]
    assert collect_column_by_id(lease_df, "lease_end_year") == [
        year and year + 99 for year, *_ in cases
    ]


def test_deduplication_keeps_one_tied_row_and_ranks_null_price_lowest(spark):
    result = reject_duplicate_keys(
        records(
            spark,
            make_price_overrides(
                None, 250_000.0, 300_000.0, 300_000.0, street_name=None
            ),
        )
    )
    assert rejected_ids(result) == [1, 2, 4]
    assert reject_duplicate_keys(result.passed).rejected.isEmpty()


def test_deduplication_key_is_case_sensitive_and_includes_unknown_columns(spark):
    sales_df = records(spark, [{}, {"town": "Ang Mo Kio"}, {}, {}]).withColumn(
        "remarks", F.col("record_id") == 3
    )
    assert rejected_ids(reject_duplicate_keys(sales_df)) == [4]


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        pytest.param(
            make_price_overrides(*[300_000.0] * 10, 900_000.0),
            [11],
            id="eleven sales can hold an outlier",
        ),
        pytest.param(
            make_price_overrides(*[300_000.0] * 9, 900_000.0), [], id="ten cannot"
        ),
        pytest.param(
            make_price_overrides(*[300_000.1] * 17, 270_000.1, 330_000.1),
            [],
            id="exactly three deviations",
        ),
        pytest.param(
            make_price_overrides(*[300_000.0] * 10, 900_000.0, 5.0, town=None),
            [12],
            id="no group",
        ),
        pytest.param(make_price_overrides(10_000.0, 10_001.0, None), [1], id="floor"),
    ],
)
def test_rejects_anomalous_prices(spark, changes, expected):
    assert rejected_ids(reject_anomalous_prices(records(spark, changes))) == expected


def test_equal_prices_have_zero_stddev_across_partitions(spark):
    (stats,) = compute_price_statistics(
        records(spark, make_price_overrides(*[300_000.1] * 101)).repartition(7)
    ).collect()
    assert (stats.price_mean, stats.price_std) == (300_000.1, 0.0)


def test_builds_and_hashes_identifier(spark):
    identified_df = with_identifier(
        records(spark, [{}, {"flat_type": None}, {"town": " "}, {"month": None}])
    )
    assert collect_column_by_id(identified_df, "resale_identifier") == [
        "S0192301A",
        "S0190001A",
        None,
        None,
    ]
    hashed_df = replace_identifier_with_hash(identified_df)
    assert "resale_identifier" not in hashed_df.columns
    assert collect_column_by_id(hashed_df, "resale_identifier_hashed")[0].startswith(
        "448f39f057bbe98860987d8d529913af"
    )


def test_identifiers_are_deduplicated_across_years(spark):
    sales_df = records(
        spark, [{}, {"month": date(2013, 1, 1), "resale_price": 235_000.0}]
    )
    assert rejected_ids(reject_duplicate_identifiers(with_identifier(sales_df))) == [1]


def test_ties_are_broken_by_sort_order_without_record_ids(spark):
    sales_df = records(
        spark, [{"street_name": name} for name in (None, "B", "A")]
    ).drop("record_id", "received_at")
    assert (
        reject_duplicate_identifiers(with_identifier(sales_df))
        .passed.first()
        .street_name
        == "A"
    )


@pytest.mark.parametrize(
    "gate", [validate, clean, reject_duplicate_keys, reject_anomalous_prices]
)
def test_passed_rejected_split_preserves_all_rows_and_columns(spark, awkward_dir, gate):
    sales_df = load_records(spark, awkward_dir)
    result = gate(sales_df.repartition(5))
    assert (result.passed.columns, result.rejected.columns) == (
        sales_df.columns,
        [*sales_df.columns, "fail_reason"],
    )
    assert sorted(
        collect_column_by_id(result.passed, "record_id") + rejected_ids(result)
    ) == collect_column_by_id(sales_df, "record_id")
    assert rejected_ids(result) == rejected_ids(gate(sales_df))
