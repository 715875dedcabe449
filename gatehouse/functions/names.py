"""Safely reference columns whose names come from a file header."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Reference a column by its literal name, escaping dots and backticks. A ``Column`` is returned unchanged."""
    if isinstance(value, Column):
        return value
    return F.col("`" + value.replace("`", "``") + "`")
