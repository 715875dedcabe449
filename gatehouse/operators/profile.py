"""Exact column profiling and row previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructField, StructType

from gatehouse.functions.names import column
from gatehouse.functions.numbers import parse_number
from gatehouse.operators.columns import union_tables, unpivot
from gatehouse.operators.ordering import head, tail
from gatehouse.operators.quantiles import compute_exact_quantiles
from gatehouse.operators.sieve import Sieve
from gatehouse.runtime.actions import run_concurrently, create_small_dataframe
from gatehouse.runtime.scratch import scratch_scope, stage_and_observe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
LISTED_VALUES = 20

PROFILE_SCHEMA = (
    "column_name string, data_type string, row_count long, duplicate_rows long, null_count long, "
    "distinct_count long, first_values array<string>, "
    "mean double, std double, minimum double, q1 double, median double, q3 double, maximum double"
)

ColumnStats = dict[str, dict]

_COPIES = "__copies"
_NO_ROWS = {
    "row_count": 0,
    "duplicate_rows": 0,
    "null_count": 0,
    "distinct_count": 0,
    "first_values": [],
}


def profile(rows: DataFrame, numbers_in_text: Sequence[str] = ()) -> DataFrame:
    """Return one row per column with its type, null count, and the table's total and duplicate row counts.

    String columns also report their distinct count and 20 smallest values. Numeric columns report mean, sample
    standard deviation, min, max and exact quartiles. Dates report the same as days since 1970, except for the
    standard deviation. String columns in ``numbers_in_text`` also get numeric statistics over their parseable values.

    The input is scanned three times so that only potential duplicates are shuffled. All statistics are derived from
    per-column value counts, which are much smaller than the input.
    """
    with scratch_scope(rows.sparkSession):
        value_counts = _count_values(rows, numbers_in_text)
        value_counts, distinct_numbers = stage_and_observe(
            value_counts, F.count_if("is_number"), section="is_number"
        )
        numeric_df = value_counts.filter("is_number")
        partial_stats = run_concurrently(
            lambda: _compute_summary_stats(value_counts),
            lambda: _collect_by_column(
                compute_exact_quantiles(
                    numeric_df,
                    ["column_name"],
                    "number",
                    QUARTILES,
                    "n",
                    distinct_numbers,
                )
            ),
            lambda: _collect_smallest_values(value_counts),
        )
    report = []
    for name, data_type in rows.dtypes:
        stats = {"column_name": name, "data_type": data_type, **_NO_ROWS}
        for stats_by_column in partial_stats:
            stats.update(stats_by_column.get(name, {}))
        if data_type != "string":
            stats.update(distinct_count=None, first_values=None)
        if data_type == "date":
            stats.update(std=None)
        report.append(stats)
    fields = StructType.fromDDL(PROFILE_SCHEMA).names
    return create_small_dataframe(
        rows.sparkSession,
        ([stats.get(f) for f in fields] for stats in report),
        PROFILE_SCHEMA,
    )


def preview(sales: DataFrame, order: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first and last ``count`` sales by ``order``, each with the table's row count and month range."""
    summary_df = sales.agg(
        F.count("*"), F.min("month").cast("string"), F.max("month").cast("string")
    )
    total_rows, first_month, last_month = summary_df.first()
    samples = {"head": head(sales, order, count), "tail": tail(sales, order, count)}
    return union_tables(
        [df.select(F.lit(side).alias("side"), "*") for side, df in samples.items()]
    ).withColumns(
        {
            "total_rows": F.lit(total_rows).cast("long"),
            "first_month": F.lit(first_month).cast("date"),
            "last_month": F.lit(last_month).cast("date"),
        }
    )


def _count_values(rows: DataFrame, numbers_in_text: Sequence[str]) -> DataFrame:
    """Count total rows (``n``) and duplicate rows (``repeats``) per column and value (``text``, ``number``)."""

    def to_value_struct(field: StructField) -> Column:
        value, number = column(field.name), F.lit(None)
        if isinstance(field.dataType, (DateType, NumericType)):
            value, number = F.lit(None), (
                F.unix_date(value) if isinstance(field.dataType, DateType) else value
            )
        return F.struct(
            value.cast("string").alias("text"), number.cast("double").alias("number")
        )

    duplicate_filter = Sieve.of_repeated(rows.columns, rows).staged()
    unique_df = duplicate_filter.missed(rows).withColumn(_COPIES, F.lit(1))
    deduplicated_df = _with_copies(duplicate_filter.caught(rows)).union(unique_df)
    value_structs = {field.name: to_value_struct(field) for field in rows.schema}
    unpivoted_df = unpivot(
        deduplicated_df, value_structs, "column_name", "value", [_COPIES]
    )
    value_counts = unpivoted_df.groupBy(
        "column_name", "value.text", "value.number"
    ).agg(F.sum(_COPIES).alias("n"), (F.sum(_COPIES) - F.count("*")).alias("repeats"))
    number = F.when(
        F.col("column_name").isin(*numbers_in_text), parse_number("text")
    ).otherwise(F.col("number"))
    return value_counts.withColumn("number", number).withColumn(
        "is_number", F.col("number").isNotNull()
    )


def _with_copies(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return rows.groupBy(*map(column, rows.columns)).agg(F.count("*").alias(_COPIES))


def _compute_summary_stats(value_counts: DataFrame) -> ColumnStats:
    """Compute counts, min, max and mean, then the standard deviation in a second pass."""
    number, n = F.col("number"), F.col("n")
    numeric_count = F.sum(F.when(F.col("is_number"), n))
    summaries = _collect_by_column(
        value_counts.groupBy("column_name").agg(
            F.sum(n).alias("row_count"),
            F.sum("repeats").alias("duplicate_rows"),
            F.sum(
                F.when(F.col("text").isNull() & number.isNull(), n).otherwise(0)
            ).alias("null_count"),
            F.count("text").alias("distinct_count"),
            F.when(F.min(number) == F.max(number), F.min(number))
            .otherwise(F.sum(number * n) / numeric_count)
            .alias("mean"),
            F.min(number).alias("minimum"),
            F.max(number).alias("maximum"),
        )
    )
    means = [
        F.when(F.col("column_name") == name, stats["mean"])
        for name, stats in summaries.items()
    ]
    stddev = F.sqrt(
        F.try_divide(
            F.sum((number - F.coalesce(*means, F.lit(0.0))) ** 2 * n), F.sum(n) - 1
        )
    )
    stddevs = _collect_by_column(
        value_counts.filter("is_number").groupBy("column_name").agg(stddev.alias("std"))
    )
    return {name: stats | stddevs.get(name, {}) for name, stats in summaries.items()}


def _collect_smallest_values(value_counts: DataFrame) -> ColumnStats:
    # Spark applies the rank limit within each task before the shuffle.
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("text"))
    smallest_df = (
        value_counts.filter(F.col("text").isNotNull())
        .withColumn("place", rank)
        .filter(F.col("place") <= LISTED_VALUES)
    )
    return _collect_by_column(
        smallest_df.groupBy("column_name").agg(
            F.sort_array(F.collect_list("text")).alias("first_values")
        )
    )


def _collect_by_column(stats_df: DataFrame) -> ColumnStats:
    return {row.column_name: row.asDict() for row in stats_df.collect()}
