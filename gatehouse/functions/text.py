"""String normalisation and missing-value handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.names import ColumnOrName, column

# Unicode whitespace and the separators U+001C to U+001F. Spark's built-in trim only removes ASCII spaces.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Missing-value markers found in CSV files written by spreadsheets and pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Blank text becomes an empty string, not null."""
    text = column(text)
    # Fast path: most values start and end with visible ASCII, and this check costs half as much as btrim.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def normalize_string(text: ColumnOrName) -> Column:
    """Trim and uppercase text for comparison."""
    return F.upper(trim_whitespace(text))


def null_if_marker(text: ColumnOrName) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    text = column(text)
    return F.when(~text.isin(*MISSING_MARKERS), text)
