"""Column expressions and DataFrame reshaping helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.names import column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_PIECES_PER_SECTION = 16


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def utf8_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(name), F.lit("")).cast("binary")


def row_key() -> Column:
    """Return a hash that, used with ``doc_id``, distinguishes different texts with the same id."""
    return F.xxhash64("doc_id", "text")


def pack_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_cols`` at the top level."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items())
    )


def unpack_rows(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Reverse :func:`pack_rows`, keeping ``extra_cols``. They replace input columns of the same name."""
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *extra_cols
    )


def with_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. It is evaluated once, even if a later filter uses a field."""
    expanded = rows.select(F.struct("*").alias("row"), F.inline(F.array(fields)))
    return unpack_rows(expanded, *expanded.columns[1:])


def unpack_with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Unpack documents from :func:`pack_rows` and replace their text, updating any ``n_chars`` where it changed."""
    # Use a temporary name first: inside a lambda, Spark resolves ``text`` to the new alias in the same projection.
    docs, row, text = docs.withColumn("new_text", text), F.col("row"), F.col("new_text")
    columns = {name: row[name] for name in docs.schema["row"].dataType.names} | {
        "text": text
    }
    if "n_chars" in columns:
        new_length = F.length(text).cast(
            docs.schema["row"].dataType["n_chars"].dataType
        )
        columns["n_chars"] = F.when(
            text.eqNullSafe(row["text"]), row["n_chars"]
        ).otherwise(new_length)
    return docs.select(*(value.alias(name) for name, value in columns.items()))


def replace_spans(value: Column, spans: Column, replacement: str = "") -> Column:
    """Return ``value`` as a string with each span replaced by ``replacement``.

    ``spans`` (``start``, exclusive ``end``) must be sorted and disjoint. Offsets are in code points for a string and in
    bytes for a binary value.
    """
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(value)))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.array_join(
        _evaluate_once(gaps, lambda gaps: _extract_substrings(value, gaps)), replacement
    )


def _extract_substrings(value: Column, spans: Column) -> Column:
    """Extract the substring for each span. ``spans`` must be sorted and non-empty.

    Each ``substring`` call scans its input, so the n substrings are extracted from about sqrt(n) sections of the value.
    This costs 2 sqrt(n) full scans instead of n.
    """

    def extract_from_section(section_spans: Column) -> Column:
        offset = section_spans[0].start

        def extract_span(section: Column, span: Column) -> Column:
            return F.substring(
                section, span.start - offset + 1, span.end - span.start
            ).cast("string")

        section_expr = F.substring(
            value, offset + 1, F.element_at(section_spans, -1).end - offset
        )
        return _evaluate_once(
            section_expr,
            lambda section: F.transform(
                section_spans, lambda span: extract_span(section, span)
            ),
        )

    step = F.greatest(F.sqrt(F.size(spans)).cast("int"), F.lit(_MIN_PIECES_PER_SECTION))
    span_groups = F.transform(
        F.sequence(F.lit(1), F.size(spans), step),
        lambda start: F.slice(spans, start, step),
    )
    return F.flatten(F.transform(span_groups, extract_from_section))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a nested lambda references it."""
    return F.transform(F.array(value), func)[0]
