"""Parse uploaded CSV files, stored one per row in ``content``, each with its own header.

Spark's CSV reader would match columns across files by position. Instead, each file is split into record batches during
the scan, the batches are repartitioned, and fields are resolved by name against the file's own header, so any number
of schemas can be read together. Contents are scanned and parsed once, and all downstream queries reuse the result.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.csv_text import (
    parse_csv_fields,
    split_csv_records,
    first_csv_record,
)
from gatehouse.functions.months import is_malformed_month, try_parse_month
from gatehouse.functions.rules import failed_rule_codes, in_period
from gatehouse.functions.text import null_if_marker
from gatehouse.operators.columns import with_columns_evaluated_once
from gatehouse.operators.lookup import attach
from gatehouse.operators.skew import get_shuffle_partitions
from gatehouse.operators.verdict import Verdict
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.runtime.scratch import stage
from gatehouse.schema import (
    FAIL_REASON,
    INGEST_METADATA_COLUMNS,
    LEASE_COLUMNS,
    OTHER_COLUMNS,
    SALE_COLUMNS,
)

KNOWN_COLUMNS = (*SALE_COLUMNS, "remaining_lease")
TOO_MANY_FIELDS = "too_many_fields"

RECORDS_PER_BATCH = 256
# Maximum number of extra fields promoted to columns, ranked by file count. The rest stay as name/value pairs.
OWN_COLUMNS = 200

# Lease values supplied in a file are recomputed, so they are not treated as extra columns.
_STANDARD_COLUMNS = [*SALE_COLUMNS, *LEASE_COLUMNS]

_KIND = "kind"
_FILE = "file"
_RECORD = "record"
_LONG_RECORD = "long"


@dataclass(frozen=True)
class ParsedUploads:
    """File metadata and parsed records staged by :func:`parse_uploads`.

    Attributes:
        files: ``file_id``, the column names in ``header``, a content ``digest`` and, optionally, the full ``upload``.
        records: ``file_id``, ``surplus`` (field count minus header length), the known columns, and extra fields as
            ``name``/``value`` pairs sorted by name. Absent fields and missing-value markers are null.
        long_records: Records with more fields than their header, with the original text in ``raw_record``.
    """

    files: DataFrame
    records: DataFrame
    long_records: DataFrame

    def inspection(self) -> Verdict:
        """Validate the files, reporting record counts, error counts and missing sale columns per ``file_id``.

        A file is rejected if it lacks a sale column, has a record with too many fields or has a malformed month.
        """
        long_df = self.long_records.select("file_id", F.lit(1), F.lit(None))
        counts_df = (
            self.records.select("file_id", "surplus", "month")
            .union(long_df)
            .groupBy("file_id")
            .agg(
                F.count("*").alias("record_count"),
                F.count_if(F.col("surplus") < 0).alias("short_records"),
                F.count_if(F.col("surplus") > 0).alias("long_records"),
                F.count_if(is_malformed_month("month")).alias("malformed_months"),
            )
        )
        headers_df = self.files.select(
            "file_id", find_missing_columns(F.col("header")).alias("missing_columns")
        )
        rules = {
            "missing_columns": F.size("missing_columns") == 0,
            "long_records": F.col("long_records") == 0,
            "malformed_months": F.col("malformed_months") == 0,
        }
        return Verdict(
            counts_df.join(headers_df, "file_id", "right")
            .fillna(0)
            .withColumn(FAIL_REASON, failed_rule_codes(rules))
        )

    def sales(
        self, file_ids_df: DataFrame, policy: Policy = DEFAULT_POLICY
    ) -> DataFrame:
        """Return the given files' sales within the policy period, in the combined layer's schema plus extra fields."""
        selected_df = attach(
            self.records, file_ids_df.select("file_id"), ["file_id"], "semi"
        ).drop("file_id", "surplus")
        return with_columns_evaluated_once(
            selected_df, month=try_parse_month("month")
        ).filter(in_period(policy))

    def sales_with_all_columns(
        self,
        file_ids_df: DataFrame,
        policy: Policy = DEFAULT_POLICY,
        preferred: Sequence[str] = (),
    ) -> DataFrame:
        """Return :meth:`sales` with extra header fields promoted to columns, prioritizing ``preferred`` names.

        Names are preserved where Spark allows. Case-insensitive collisions and names reserved by the pipeline get a
        numeric suffix. Fields beyond the ``OWN_COLUMNS`` limit remain in ``other_columns``.
        """
        extra_name = F.explode(
            F.array_except("header", F.lit(_STANDARD_COLUMNS))
        ).alias("name")
        names = self.files.join(file_ids_df, "file_id", "semi").select(extra_name)
        ranked_df = (
            names.groupBy("name")
            .count()
            .orderBy(~F.col("name").isin(*preferred), F.desc("count"), "name")
        )
        names = [name for name, _ in ranked_df.take(OWN_COLUMNS + 1)]
        promoted_names = sorted(
            names[:OWN_COLUMNS], key=lambda name: (name != name.lower(), name)
        )

        used_names = {
            *KNOWN_COLUMNS,
            *LEASE_COLUMNS,
            *INGEST_METADATA_COLUMNS,
            FAIL_REASON,
            OTHER_COLUMNS,
        }
        columns = []
        for name in promoted_names:
            alias = next(
                candidate
                for candidate in _candidate_column_names(name)
                if candidate.lower() not in used_names
            )
            used_names.add(alias.lower())
            columns.append(F.map_from_entries(OTHER_COLUMNS)[F.lit(name)].alias(alias))
        if len(names) > OWN_COLUMNS:
            columns.append(
                F.filter(
                    OTHER_COLUMNS, lambda pair: ~pair["name"].isin(*promoted_names)
                ).alias(OTHER_COLUMNS)
            )
        return self.sales(file_ids_df, policy).select(*KNOWN_COLUMNS, *columns)


def parse_uploads(df: DataFrame, keep_uploads: bool = False) -> ParsedUploads:
    """Scan the files once and stage their headers, digests and parsed records, partitioned by row kind."""
    split_df = with_columns_evaluated_once(df, records=split_csv_records("content"))
    starts = F.sequence(
        F.lit(2), F.greatest(F.size("records"), F.lit(2)), F.lit(RECORDS_PER_BATCH)
    )
    upload = F.when(F.lit(keep_uploads), F.struct(*df.columns))
    file_info = F.struct(F.sha2("content", 256).alias("digest"), upload.alias("upload"))

    def build_batch(start: Column) -> Column:
        records = F.slice("records", start, RECORDS_PER_BATCH).alias("records")
        return F.struct(
            start.alias("start"),
            F.get("records", 0).alias("header"),
            records,
            F.when(start == 2, file_info),
        )

    batches_df = split_df.select(
        "file_id",
        F.inline(F.transform(starts, build_batch)).alias(
            "start", "header", "records", "file"
        ),
    )
    parsed_df = stage(
        _parse_batches(
            batches_df.repartition(get_shuffle_partitions(df), "file_id", "start")
        ),
        section=_KIND,
    )

    def read_partition(kind: str, *columns: str | Column) -> DataFrame:
        return parsed_df.filter(F.col(_KIND) == kind).select("file_id", *columns)

    return ParsedUploads(
        read_partition(_FILE, "header", "file.*"),
        read_partition(_RECORD, "surplus", *KNOWN_COLUMNS, OTHER_COLUMNS),
        read_partition(
            _LONG_RECORD,
            *KNOWN_COLUMNS,
            "raw_record",
            F.lit(TOO_MANY_FIELDS).alias(FAIL_REASON),
        ),
    )


def with_header(df: DataFrame) -> DataFrame:
    """Add a ``header`` array parsed from each file's first record. Empty files get an empty array."""
    header_df = with_columns_evaluated_once(df, header=first_csv_record("content"))
    return with_columns_evaluated_once(
        header_df,
        header=F.when(F.col("header") == "", F.array()).otherwise(
            parse_csv_fields("header")
        ),
    )


def find_missing_columns(header: Column) -> Column:
    """Return the sale columns with no exact match in ``header``, in ascending order."""
    return F.array_except(F.lit(sorted(SALE_COLUMNS)), header)


def _parse_batches(df: DataFrame) -> DataFrame:
    """Parse batches into one row per record, prepending a metadata row (null record) to each file's first batch."""

    def is_extra_column(entry: Column, index: Column) -> Column:
        is_duplicate = entry.key.eqNullSafe(F.get("by_name", index - 1).key)
        return ~is_duplicate & ~entry.key.isin(*_STANDARD_COLUMNS)

    def get_field(index: Column) -> Column:
        return null_if_marker(F.get("fields", index))

    df = with_columns_evaluated_once(
        df, header=F.coalesce(parse_csv_fields("header"), F.array())
    )
    entries = F.transform(
        "header", lambda name, index: F.struct(name.alias("key"), index.alias("at"))
    )
    df = with_columns_evaluated_once(df, by_name=F.sort_array(entries)).withColumns(
        {
            "known": F.array(
                *(
                    F.array_position("header", name).cast("int") - 1
                    for name in KNOWN_COLUMNS
                )
            ),
            "others": F.filter("by_name", is_extra_column),
            "records": F.when(F.col("file").isNull(), F.col("records")).otherwise(
                F.array_prepend("records", None)
            ),
        }
    )
    records_df = with_columns_evaluated_once(
        df.withColumn("record", F.explode("records")), fields=parse_csv_fields("record")
    )
    is_file_row = F.col("record").isNull()
    field_count_diff = F.size("fields") - F.size("header")
    pairs = F.transform(
        "others",
        lambda entry: F.struct(
            entry.key.alias("name"), get_field(entry.at).alias("value")
        ),
    )
    return records_df.select(
        "file_id",
        *(F.when(is_file_row, F.col(name)).alias(name) for name in ("header", "file")),
        field_count_diff.alias("surplus"),
        *(
            get_field(F.col("known")[i]).alias(name)
            for i, name in enumerate(KNOWN_COLUMNS)
        ),
        F.filter(pairs, lambda pair: pair.value.isNotNull()).alias(OTHER_COLUMNS),
        F.when(field_count_diff > 0, F.col("record")).alias("raw_record"),
        F.when(is_file_row, _FILE)
        .when(field_count_diff > 0, _LONG_RECORD)
        .otherwise(_RECORD)
        .alias(_KIND),
    )


def _candidate_column_names(name: str) -> Iterable[str]:
    """Yield candidate column names. A double-underscore prefix is reserved for internal columns."""
    base_name = f"column{name}" if not name or name.startswith("__") else name
    yield base_name
    yield from (f"{base_name}_{suffix}" for suffix in count(2))
