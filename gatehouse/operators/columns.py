"""Schema-driven transformations that handle known and unknown columns the same way."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gatehouse.functions.names import ColumnOrName, column
from gatehouse.functions.numbers import finite_or_null, parse_number
from gatehouse.functions.text import normalize_string, null_if_marker


def get_string_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def get_name_value_columns(rows: DataFrame) -> list[str]:
    """Return the names of the columns that store extra fields as arrays of ``name``/``value`` structs."""
    return [
        name
        for name, data_type in rows.dtypes
        if data_type == "array<struct<name:string,value:string>>"
    ]


def normalize_text(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim and upper-case ``columns``, defaulting to all string columns and the values in all name/value columns."""
    normalized = {
        name: normalize_string(name) for name in columns or get_string_columns(rows)
    }
    for name in () if columns else get_name_value_columns(rows):
        normalized[name] = F.transform(
            column(name),
            lambda pair: pair.withField("value", normalize_string(pair.value)),
        )
    return rows.withColumns(normalized)


def nullify_missing_markers(rows: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in every string column."""
    return rows.withColumns(
        {name: null_if_marker(name) for name in get_string_columns(rows)}
    )


def coerce_numbers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert string or numeric ``columns`` to doubles. Unparseable and non-finite values become null."""
    string_cols = set(get_string_columns(rows))
    rows = rows.withColumns(
        {
            name: finite_or_null(column(name).cast("double"))
            for name in columns
            if name not in string_cols
        }
    )
    return with_columns_evaluated_once(
        rows, **{name: parse_number(name) for name in columns if name in string_cols}
    )


def with_column_last(rows: DataFrame, last_col: str) -> DataFrame:
    """Move one column to the end."""
    return rows.select(
        *(column(name) for name in rows.columns if name != last_col), column(last_col)
    )


def union_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name.

    Missing columns are filled with null. Columns with conflicting types are cast to string,
    since Spark would otherwise cast the strings to numbers and fail on malformed values.
    """
    column_types = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            column_types[field.name].add(field.dataType.simpleString())

    def align_types(df: DataFrame) -> DataFrame:
        casts = {
            name: column(name).cast("string")
            for name in df.columns
            if len(column_types[name]) > 1
        }
        return df.withColumns(casts) if casts else df

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(align_types, dfs),
    )


def unpivot(
    rows: DataFrame,
    expressions: Mapping[str, Column],
    name_col: str,
    value_col: str,
    id_cols: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return one row per input row and expression, with ``id_cols`` and the expression's name and value."""
    pairs = [
        F.struct(F.lit(name).alias(name_col), expression.alias(value_col))
        for name, expression in expressions.items()
    ]
    return rows.select(*id_cols, F.inline(F.array(*pairs)))


def with_columns_evaluated_once(rows: DataFrame, **expressions: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once per row.

    The optimiser inlines an ordinary projection into every filter that references it. Exploding a
    single-element array prevents this while still producing exactly one row per input row.
    """
    for name, expression in expressions.items():
        rows = rows.withColumn(name, F.explode(F.array(expression)))
    return rows
