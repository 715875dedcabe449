"""Read and write CSV datasets, preserving whitespace, quotes and line breaks across a round trip."""

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gatehouse.functions.csv_text import csv_field_count
from gatehouse.functions.names import column
from gatehouse.operators.columns import nullify_missing_markers, get_name_value_columns
from gatehouse.runtime.files import HadoopPath
from gatehouse.runtime.session import get_setting_bytes

# Multiline CSV is not splittable (one task per file), so limit files to a few hundred megabytes.
MAX_RECORDS_PER_FILE = 2_000_000

# The fastest level compresses almost as well as the default, in a fraction of the time.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Spark reads empty strings as null unless nullValue is set to something else.
_NULL_SENTINEL = "\0null\0"
_RAGGED = "__ragged_record"
_FIELD_COUNT = "__field_count"
_LINE_END_FILE = "_LINE_END"


def write_csv(
    rows: DataFrame,
    path: str,
    sidecars: Mapping[str, str] | None = None,
    *,
    compressed: bool = False,
) -> int:
    """Overwrite the dataset at ``path`` and return the number of records written.

    The new version is written to a sibling directory and swapped in only when complete, so a failed write changes
    nothing. The old version is kept in a hidden sibling directory for the owner to expire. ``sidecars`` maps the names
    of small metadata files to their contents. ``compressed`` enables gzip; :func:`read_csv` reads either format.

    Every file has a header, even for an empty dataset. Nulls are written as empty fields, empty strings as ``""``,
    and columns of name/value pairs as JSON objects.
    """
    spark = rows.sparkSession
    observation = Observation()
    target = HadoopPath(spark, path)
    temp_path = target.hidden_sibling("draft")
    for name in get_name_value_columns(rows):
        rows = rows.withColumn(name, F.to_json(F.map_from_entries(column(name))))
    options = {
        "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
        **(_GZIP_OPTIONS if compressed else {}),
    }
    try:
        rows.observe(observation, F.count("*").alias("records")).write.options(
            **options
        ).csv(
            temp_path,
            header=True,
            escape='"',
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    except Exception:
        HadoopPath(spark, temp_path).remove()
        raise
    for name, content in {_LINE_END_FILE: "\n", **(sidecars or {})}.items():
        HadoopPath(spark, f"{temp_path}/{name}").create_text(content)
    if target.exists():
        target.move_to(target.hidden_sibling("superseded"))
    HadoopPath(spark, temp_path).move_to(path)
    return observation.get["records"]


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    multiline: bool = True,
    verbatim: bool = False,
    strict: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory as string columns, padding short records with nulls.

    All files must have the same header. A mismatch fails the read rather than matching columns by position. Quoted
    line breaks are preserved.

    Args:
        multiline: Whether quoted fields may contain line breaks. If False, a large file can be read in parallel.
        verbatim: Keep missing-value markers as strings, so that only empty fields are null.
        strict: Fail on records with more fields than the header, which Spark would silently truncate.
        line_end: The line terminator, which :func:`write_csv` datasets supply in a sidecar file. If unknown, records
            may end in LF or CRLF, and a trailing CR in the last field is treated as part of it, even inside quotes.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multiline,
        "nullValue": _NULL_SENTINEL,
        "enforceSchema": False,
    }
    if multiline:
        sidecar = HadoopPath(spark, f"{path}/{_LINE_END_FILE}")
        line_end = sidecar.read_text() if sidecar.exists() else line_end
        # Set lineSep explicitly, because auto-detection makes the parser rewrite quoted line breaks.
        options["lineSep"] = line_end or "\n"
    df = spark.read.csv(path, **options)
    columns = df.columns
    allow_crlf = multiline and not line_end
    if strict:
        schema = StructType([*df.schema, StructField(_RAGGED, StringType())])
        df = spark.read.csv(path, schema, columnNameOfCorruptRecord=_RAGGED, **options)
        df = df.withColumn(
            _FIELD_COUNT, F.coalesce(csv_field_count(_RAGGED), F.lit(len(columns)))
        )
        error_message = F.concat(F.lit("more fields than the header has: "), _RAGGED)
        df = df.filter(
            F.assert_true(F.col(_FIELD_COUNT) <= len(columns), error_message).isNull()
        )
    else:
        df = df.withColumn(_FIELD_COUNT, F.lit(len(columns)))
    df = df.select(
        *(
            starmap(_strip_trailing_cr, enumerate(columns, 1))
            if allow_crlf
            else map(column, columns)
        )
    )
    df = _repartition_large_files(df, path) if multiline else df
    return df if verbatim else nullify_missing_markers(df)


def _strip_trailing_cr(position: int, name: str) -> Column:
    """Strip the CR that a CRLF line ending leaves on the last field of a record or header."""
    field = column(name)
    stripped = F.nullif(F.substring(field, 1, F.length(field) - 1), F.lit(""))
    has_terminator_cr = field.endswith("\r") & (F.col(_FIELD_COUNT) == position)
    return (
        F.when(has_terminator_cr, stripped)
        .otherwise(field)
        .alias(name.removesuffix("\r"))
    )


def _repartition_large_files(rows: DataFrame, path: str) -> DataFrame:
    """Repartition input read from a few large, unsplittable files, so that only parsing is serial."""
    spark = rows.sparkSession
    if (num_files := len(rows.inputFiles())) >= spark.sparkContext.defaultParallelism:
        return rows
    num_tasks = HadoopPath(spark, path).size_in_bytes() // get_setting_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    return rows.repartition(num_tasks) if num_tasks > num_files else rows
