"""Build and hash the nine-character resale identifier.

For example, a January sale in block 19, with a group mean price of 230,000 and a town
starting with A, produces ``S`` ``019`` ``23`` ``01`` ``A``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.names import ColumnOrName, column
from gatehouse.functions.text import normalize_string

PREFIX = "S"
NO_PRICE_CODE = "00"
HASH_LENGTH = 64


def block_code(block: ColumnOrName) -> Column:
    """Return up to three leading digits of the first number in ``block``, left-padded with zeros."""
    digits = F.regexp_extract(column(block), r"\p{Nd}{1,3}", 0)
    return F.lpad(F.coalesce(digits, F.lit("")), 3, "0")


def price_code(mean_price: ColumnOrName) -> Column:
    """Return the first two characters of the mean price truncated to an integer."""
    mean_price = column(mean_price)
    truncated_price = F.format_string("%02.0f", mean_price - mean_price % 1)
    return F.when(mean_price.isNull(), NO_PRICE_CODE).otherwise(
        F.substring(truncated_price, 1, 2)
    )


def month_code(month: ColumnOrName) -> Column:
    """Format the calendar month as two digits."""
    return F.lpad(F.month(column(month)).cast("string"), 2, "0")


def town_initial(town: ColumnOrName) -> Column:
    """Return the town's first character in uppercase, or null if the town is blank."""
    return F.nullif(F.substring(normalize_string(town), 1, 1), F.lit(""))


def resale_identifier(
    block: ColumnOrName,
    group_price_code: ColumnOrName,
    month: ColumnOrName,
    town: ColumnOrName,
) -> Column:
    """Build a sale's identifier using its group's price code. Return null if the month or town is missing."""
    group_price_code = F.coalesce(column(group_price_code), F.lit(NO_PRICE_CODE))
    return F.concat(
        F.lit(PREFIX),
        block_code(block),
        group_price_code,
        month_code(month),
        town_initial(town),
    )


def identifier_hash(identifier: ColumnOrName) -> Column:
    """Return the unsalted SHA-256 as lowercase hex. This does not anonymise, as identifiers can be brute-forced."""
    return F.sha2(column(identifier), 256)
