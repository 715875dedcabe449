"""Numeric parsing, and arithmetic that must be independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.names import ColumnOrName, column
from gatehouse.functions.text import WHITESPACE

# Stricter than Spark's cast, which would parse "12D" as 12 and "NAN" as NaN.
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_DECIMAL_PATTERN = rf"\A[{WHITESPACE}]*+({_DECIMAL_PATTERN})[{WHITESPACE}]*+\z"

# Scores within this relative tolerance of a threshold count as equal to it, to absorb floating-point error.
_TIE_TOLERANCE = 1e-12


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = column(value)
    return F.when(F.abs(value) < float("inf"), value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string with optional whitespace, sign and exponent as a double. Return null if invalid."""
    text = column(text)
    # The regex is several times slower than the cast, so skip it for strings that are safe to cast directly:
    # those that start with a sign, decimal point or digit, end with a digit, and are not hexadecimal.
    is_hex = text.contains("x") | text.contains("X")
    safe_to_cast = (
        text.between("+", ":") & F.substring(text, -1, 1).between("0", "9") & ~is_hex
    )
    return finite_or_null(
        F.when(safe_to_cast, text)
        .otherwise(F.regexp_extract(text, _PADDED_DECIMAL_PATTERN, 1))
        .try_cast("double")
    )


def exact_sum(amount: ColumnOrName) -> Column:
    """Aggregate: sum as decimals so the result is independent of row order. Falls back to a plain sum on overflow."""
    amount = column(amount)
    return F.coalesce(_decimal_sum(amount).cast("double"), F.sum(amount))


def truncated_mean(amount: ColumnOrName) -> Column:
    """Aggregate: return the truncated mean. Uses decimals, as floating-point error could make it off by one."""
    amount = column(amount)
    integer_mean = F.call_function(
        "div", _decimal_sum(amount), F.greatest(F.count(amount), F.lit(1))
    )
    return F.coalesce(integer_mean.cast("double"), F.avg(amount) - F.avg(amount) % 1)


def z_score(value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName) -> Column:
    """Return the z-score, or null if the standard deviation is zero or null."""
    return F.try_divide(column(value) - column(mean), column(stddev))


def add_tie_tolerance(threshold: float) -> float:
    """Increase a positive threshold slightly so that exact ties never exceed it, regardless of summation order."""
    return threshold * (1 + _TIE_TOLERANCE)


def exceeds_threshold(score: Column, threshold: float) -> Column:
    """Check whether a score is strictly above a positive threshold, allowing for floating-point error."""
    return ~F.isnan(score) & (score > add_tie_tolerance(threshold))


def _decimal_sum(amount: Column) -> Column:
    """Aggregate: return the sum as a decimal, or null on overflow."""
    decimal_amount = amount.try_cast("decimal(28,10)")
    return F.when(F.count(decimal_amount) == F.count(amount), F.try_sum(decimal_amount))
