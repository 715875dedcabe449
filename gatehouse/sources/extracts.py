"""Published extracts: tables of string columns whose schemas vary by source."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.columns import nullify_missing_markers, union_tables
from gatehouse.sources.csv_files import read_csv

# Added by union_extracts: the name and start month of each row's source extract.
SOURCE = "__source"
START_MONTH = "__start_month"


@dataclass(frozen=True)
class Extract:
    """One source's rows as strings. Rows before ``start_month`` should be excluded from this source."""

    name: str
    rows: DataFrame
    start_month: date | None = None


@dataclass(frozen=True)
class CsvSource:
    """An extract stored as a CSV file, or as a directory of files with the same header.

    Attributes:
        start_month: The first month to include from this source, or None to include all months.
        month_column: The column containing the sale month as ``YYYY-MM``.
        multiline: Whether quoted fields may contain line breaks. If False, a large file can be read in parallel.
        line_end: The line terminator. By default, each record may end in LF or CRLF.
    """

    path: str
    start_month: date | None = None
    month_column: str = "month"
    multiline: bool = True
    line_end: str | None = None

    def load(self, spark: SparkSession) -> Extract:
        """Load the source using its own header. Records with more fields than the header fail when read."""
        df = read_csv(
            spark,
            self.path,
            multiline=self.multiline,
            verbatim=True,
            strict=True,
            line_end=self.line_end,
        )
        if self.month_column not in df.columns:
            raise ValueError(f"{self.path} has no column {self.month_column!r}")
        return Extract(
            self.path,
            df.withColumnRenamed(self.month_column, "month"),
            self.start_month,
        )


def union_extracts(extracts: Sequence[Extract]) -> DataFrame:
    """Union the extracts by column name and replace missing-value markers with null."""
    tagged_dfs = [
        extract.rows.withColumns(
            {
                SOURCE: F.lit(extract.name),
                START_MONTH: F.lit(extract.start_month).cast("date"),
            }
        )
        for extract in extracts
    ]
    return nullify_missing_markers(union_tables(tagged_dfs))


def is_before_start_month(month: Column) -> Column:
    """Check whether a row from :func:`union_extracts` predates the start month of its extract."""
    return F.coalesce(month < F.col(START_MONTH), F.lit(False))
