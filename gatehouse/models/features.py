"""Extract model features from dirty fields. Each feature is null when its source value is invalid."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.policy import Policy
from gatehouse.schema import LEASE_YEAR

MIN_LEASE_YEAR = 1960


def floor_number() -> Column:
    """Extract the lowest floor from the storey range."""
    return F.regexp_substr("storey_range", F.lit(r"\A[0-9]{2}")).cast("double")


def plausible_lease_year(policy: Policy) -> Column:
    """Return the lease start year if it is between ``MIN_LEASE_YEAR`` and the period's last year, otherwise null."""
    return F.when(
        F.col(LEASE_YEAR).between(MIN_LEASE_YEAR, policy.last_day.year),
        F.col(LEASE_YEAR),
    )
