"""Row-level validation rules for sales. Null values fail validation, so rules never evaluate to null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.policy import Policy
from gatehouse.schema import AREA, PRICE

# Checks the format only: allows any Unicode digits, bounds in either order, and one trailing newline.
_STOREY_RANGE_PATTERN = r"\A\p{Nd}{2} TO \p{Nd}{2}\n?\z"


def in_period(policy: Policy) -> Column:
    """Check whether the sale month is within the policy's date range."""
    return _not_null_and(
        "month", F.col("month").between(policy.first_day, policy.last_day)
    )


def is_in_code_list(field: str, policy: Policy) -> Column:
    """Check whether the field's value is in its code list. Matching ignores case but does not trim whitespace."""
    return _not_null_and(field, F.upper(field).isin(*policy.code_lists[field]))


def field_rules(
    policy: Policy, code_list_checks: Mapping[str, Column]
) -> dict[str, Column]:
    """Return the validation rules keyed by failure code, in reporting order.

    ``code_list_checks`` maps each field to a boolean column indicating whether its value is in the code list.
    """
    return {
        "invalid_date": in_period(policy),
        "invalid_town": code_list_checks["town"],
        "invalid_flat_type": code_list_checks["flat_type"],
        "invalid_flat_model": code_list_checks["flat_model"],
        "invalid_storey_range": _not_null_and(
            "storey_range", F.col("storey_range").rlike(_STOREY_RANGE_PATTERN)
        ),
    }


def range_rules(policy: Policy) -> dict[str, Column]:
    """Return the range checks for price and area. Both columns must already be numeric."""
    return {
        "invalid_price": _not_null_and(PRICE, F.col(PRICE) > 0),
        "invalid_area": _not_null_and(
            AREA, F.col(AREA).between(policy.min_area, policy.max_area)
        ),
    }


def all_rules_pass(rules: Mapping[str, Column]) -> Column:
    """Check whether a sale passes all rules."""
    result = F.lit(True)
    for rule in rules.values():
        result &= rule
    return result


def failed_rule_codes(rules: Mapping[str, Column]) -> Column:
    """Concatenate the codes of failed rules, each followed by a semicolon. Return null if all rules pass."""
    codes = [F.when(~rule, f"{code};") for code, rule in rules.items()]
    return F.when(~all_rules_pass(rules), F.concat_ws("", *codes))


def _not_null_and(field: str, condition: Column) -> Column:
    return F.col(field).isNotNull() & condition
