"""Column expressions for sale months, represented as the first day of the month."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.names import ColumnOrName, column

_MONTH_PATTERN = r"\A[0-9]{4}-(?:0?[1-9]|1[0-2])\z"


def is_malformed_month(text: ColumnOrName) -> Column:
    """Return true if the text is not a valid month such as ``2013-04`` or ``2013-4``. Return false for null."""
    text = column(text)
    return text.isNotNull() & ~text.rlike(_MONTH_PATTERN)


def try_parse_month(text: ColumnOrName) -> Column:
    """Parse text to the first day of the month, returning null if it is missing or malformed."""
    text = column(text)
    return F.when(text.rlike(_MONTH_PATTERN), text.try_cast("date"))


def parse_month(text: ColumnOrName) -> Column:
    """Parse text to the first day of the month. Nulls are preserved; malformed text raises an error on evaluation."""
    text = column(text)
    parse_error = F.raise_error(F.concat(F.lit("malformed month: "), text))
    return F.when(is_malformed_month(text), parse_error).otherwise(
        text.try_cast("date")
    )


def format_year_month(month: ColumnOrName) -> Column:
    """Format the month as ``YYYY-MM``."""
    return F.date_format(column(month), "yyyy-MM")


def is_in_months(month: ColumnOrName, months: Iterable[date]) -> Column:
    """Check whether the month is in ``months``. Uses string literals, which unlike Python dates work for any year."""
    return column(month).isin(
        [F.lit(month_start.isoformat()).cast("date") for month_start in months]
    )


def month_number(month: ColumnOrName, origin: date = date.min) -> Column:
    """Return the offset of ``month`` from ``origin`` in calendar months."""
    month = column(month)
    return (F.year(month) - origin.year) * 12 + F.month(month) - origin.month


def month_from_number(offset: ColumnOrName, origin: date) -> Column:
    """Convert a month offset from ``origin`` to a date. The inverse of :func:`month_number`."""
    return F.add_months(F.lit(origin.replace(day=1)), column(offset))
