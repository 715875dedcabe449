"""Parse CSV text stored in a column, where each file has its own header.

``from_csv`` requires a single record and a schema known in advance. These expressions
handle whole files with any number of fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.names import ColumnOrName, column

# Possessive quantifiers prevent backtracking and recursion, regardless of field length.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_csv_records(content: ColumnOrName) -> Column:
    """Split a file into records, header first, dropping line endings and empty lines but keeping quoted newlines."""
    return F.array_remove(
        F.regexp_extract_all(_strip_bom(content), F.lit(_RECORD_PATTERN), 1), ""
    )


def first_csv_record(content: ColumnOrName) -> Column:
    """Extract only the first record that :func:`split_csv_records` would return, or an empty string if none."""
    return F.regexp_extract(
        column(content), rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+{_RECORD_PATTERN}", 1
    )


def parse_csv_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    record = column(record)
    return F.when(
        record.contains('"'), F.transform(_extract_raw_fields(record), _unquote)
    ).otherwise(F.split(record, ","))


def csv_field_count(record: ColumnOrName) -> Column:
    """Return the number of fields in a record."""
    return F.size(_extract_raw_fields(column(record)))


def _extract_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def _strip_bom(content: ColumnOrName) -> Column:
    content = column(content)
    return F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)


def _unquote(field: Column) -> Column:
    unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
