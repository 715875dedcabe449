"""Select the input records for market statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.rules import in_period
from gatehouse.operators.code_lists import LISTED_FLAG_COLUMNS, join_code_lists
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.schema import AREA, PRICE


def filter_plausible_sales(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return in-period records with a listed town and flat type, a price above the floor and a plausible area.

    Uppercases town and flat type, and adds ``sale_year`` and ``unit_price`` (per square metre).
    Duplicates are not removed.
    """
    records, is_listed = join_code_lists(records, policy)
    is_plausible = (
        in_period(policy)
        & (F.col(PRICE) > policy.price_floor)
        # Spark orders NaN above infinity, so this excludes both.
        & (F.col(PRICE) < float("inf"))
        & F.col(AREA).between(policy.min_area, policy.max_area)
        & is_listed["town"]
        & is_listed["flat_type"]
    )
    return (
        records.filter(is_plausible)
        .drop(*LISTED_FLAG_COLUMNS.values())
        .withColumns(
            {
                "town": F.upper("town"),
                "flat_type": F.upper("flat_type"),
                "sale_year": F.year("month"),
                "unit_price": F.try_divide(PRICE, AREA),
            }
        )
    )
