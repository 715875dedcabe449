"""Tests for the physical plan properties that determine the performance of the quality gates."""

import re

import pytest

from gatehouse.operators.anomalies import reject_anomalous_prices
from gatehouse.operators.duplicates import reject_duplicate_keys
from gatehouse.operators.identifiers import (
    replace_identifier_with_hash,
    with_identifier,
)
from gatehouse.operators.row_gates import clean, validate, with_remaining_lease
from gatehouse.policy import DEFAULT_POLICY
from gatehouse.quality.identifiers import recover_identifiers
from gatehouse.queries import gates, market, quality
from gatehouse.sources.tables import load_plausible_sales, load_records
from tests.support import records


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("step", "expected"),
    [
        pytest.param(
            lambda df: with_remaining_lease(clean(validate(df).passed).passed),
            0,
            id="row gates",
        ),
        pytest.param(lambda df: reject_anomalous_prices(df).rows, 0, id="anomalies"),
        pytest.param(with_identifier, 0, id="identifiers"),
        pytest.param(lambda df: reject_duplicate_keys(df).rows, 1, id="duplicates"),
    ],
)
def test_shuffle_count(spark, sample_dir, plan_of, step, expected):
    plan = plan_of(step(load_records(spark, sample_dir)))
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_scan_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(gates.lease_at_sale(spark, sample_dir))
    assert (
        "ReadSchema: struct<record_id:bigint,month:date,lease_commence_date:double>"
        in plan
    )


def test_month_price_and_area_filters_are_pushed_down(spark, sample_dir, plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*",
        plan_of(load_plausible_sales(spark, sample_dir, DEFAULT_POLICY)),
    )
    assert (
        "GreaterThanOrEqual(month,2012-01-01)" in pushed_filters
        and "LessThanOrEqual(month,2016-12-31)" in pushed_filters
    )
    assert (
        "GreaterThan(resale_price,10000.0)" in pushed_filters
        and "LessThanOrEqual(floor_area_sqm,400.0)" in pushed_filters
    )


@pytest.mark.parametrize(
    "query", [market.top_priced_sales, quality.reject_review_sample]
)
def test_partial_top_n_is_applied_before_shuffle(spark, sample_dir, plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, sample_dir)))


def test_recovered_identifiers_are_never_broadcast(spark, plan_of):
    plan = plan_of(
        recover_identifiers(
            replace_identifier_with_hash(with_identifier(records(spark, [{}])))
        )
    )
    assert re.findall(r"(\w+Join) LeftOuter", plan) == ["SortMergeJoin"]
