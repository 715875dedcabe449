"""Calculate a flat's remaining lease at the time of sale.

A lease expires on 1 January of its end year. Durations use 365-day years and 30-day
months rather than calendar periods, so leap days accumulate and the month
component can reach 12.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.names import ColumnOrName, column

DAYS_PER_YEAR = 365
DAYS_PER_MONTH = 30


def remaining_lease_days(month: ColumnOrName, end_year: ColumnOrName) -> Column:
    """Return the days from sale to lease expiry: 0 if expired, null if the end year is outside 1 to 9999."""
    end_year = column(end_year)
    valid_year = F.when((end_year >= 1) & (end_year < 10_000), end_year).cast("int")
    days = F.datediff(F.make_date(valid_year, F.lit(1), F.lit(1)), column(month))
    return F.when(days < 0, 0).otherwise(days)


def whole_years(days: Column) -> Column:
    """Convert days to whole lease years, rounding down."""
    return F.floor(days / DAYS_PER_YEAR).cast("int")


def format_lease(days: Column) -> Column:
    """A number of days in words, such as ``65 Years 11 Months``."""
    months = F.floor(days % DAYS_PER_YEAR / DAYS_PER_MONTH)
    return F.concat(
        whole_years(days).cast("string"),
        F.lit(" Years "),
        months.cast("string"),
        F.lit(" Months"),
    )
