"""Row-level quality gates and derived columns. They require no shuffle and also support streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.lease import remaining_lease_days, format_lease
from gatehouse.functions.rules import (
    all_rules_pass,
    failed_rule_codes,
    field_rules,
    range_rules,
)
from gatehouse.operators.code_lists import LISTED_FLAG_COLUMNS, join_code_lists
from gatehouse.operators.columns import coerce_numbers, normalize_text
from gatehouse.operators.verdict import Verdict
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.schema import AREA, FAIL_REASON, LEASE_COLUMNS, LEASE_YEAR, PRICE

CLEANING_FAILED = "additional_cleaning_failed"


def validate(sales: DataFrame, policy: Policy = DEFAULT_POLICY) -> Verdict:
    """Validate month, town, flat type, flat model and storey range, recording every rule a row fails.

    Values are left unchanged so the quarantine preserves the original input.
    """
    sales, listed_flags = join_code_lists(sales, policy)
    verdict = Verdict(
        sales.withColumn(
            FAIL_REASON, failed_rule_codes(field_rules(policy, listed_flags))
        )
    )
    return verdict.without(*LISTED_FLAG_COLUMNS.values())


def normalize_sales(sales: DataFrame) -> DataFrame:
    """Normalize all string columns and coerce price and area to numbers."""
    return normalize_text(coerce_numbers(sales, [PRICE, AREA]))


def clean(sales: DataFrame, policy: Policy = DEFAULT_POLICY) -> Verdict:
    """Normalize text, coerce price and area to numbers, and reject sales where either fails its range check."""
    return Verdict.rejecting(
        normalize_sales(sales), ~all_rules_pass(range_rules(policy)), CLEANING_FAILED
    )


def with_range_check(
    sales: DataFrame, flag_col: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag whether each sale would pass :func:`clean`, leaving its values unchanged."""
    typed_df = coerce_numbers(
        sales.withColumn(flag_col, F.struct(PRICE, AREA)), [PRICE, AREA]
    )
    return typed_df.withColumns(
        {
            PRICE: F.col(flag_col)[PRICE],
            AREA: F.col(flag_col)[AREA],
            flag_col: all_rules_pass(range_rules(policy)),
        }
    )


def with_remaining_lease(
    sales: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``lease_end_year`` and ``remaining_lease`` at the time of sale, overwriting any source values."""
    return (
        coerce_numbers(sales.drop(*LEASE_COLUMNS), [LEASE_YEAR])
        .withColumn("lease_end_year", F.col(LEASE_YEAR) + policy.lease_years)
        .withColumn(
            "remaining_lease",
            format_lease(remaining_lease_days("month", "lease_end_year")),
        )
    )
