"""Write pages to WARC archives, deduplicate payloads using revisit records, and resolve revisits to their originals.

A set of archives is a DataFrame with a ``path`` column. Writers store it as a Parquet manifest in the output folder.
Spark commits manifest entries only from successful tasks, so files orphaned by a lost executor are never included.

Only headers are shuffled. Payloads are streamed from the source archive to the output archive within a task.
"""

import hashlib
import math
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatehouse.llm.arrays import chunked, iter_rows
from gatehouse.llm.columns import utf8_bytes
from gatehouse.llm.salting import add_group_aggregates
from gatehouse.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    Record,
    new_record_id,
    read_archive,
    write_archive,
)
from gatehouse.operators.lookup import attach
from gatehouse.operators.skew import get_shuffle_partitions
from gatehouse.runtime.scratch import stage

ARCHIVE_BYTES = 1024**3
# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100

PAGE_ID_FIELD = "Gatehouse-Page-ID"

_BATCH_BYTES = 8 * 1024**2
_HEADER_BYTES = 1024
_MANIFEST_SCHEMA = "path string, n_records long, n_bytes long"
_RECORD_SCHEMA = (
    "path string, position long, record_type string, record_id string, page_id long, url string, date string, "
    "refers_to_id string, payload_bytes long, payload_digest string"
)

Batches = Iterator[pa.RecordBatch]


def write_pages(
    pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write a response record for each row (``page_id``, ``url``, ``html``) to a new folder and return the manifest.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and a null ``page_id`` omits that
    header. Whitespace and other bytes not allowed in a URI are percent-encoded. Duplicate rows are written as separate
    records, other columns are ignored, and empty input produces no archives.
    """
    rows = pages.select("page_id", utf8_bytes("url"), utf8_bytes("html"))
    return _commit(
        rows.mapInArrow(
            partial(_write_responses, folder, _utc_timestamp(), archive_bytes),
            _MANIFEST_SCHEMA,
        ),
        folder,
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of archives committed to ``folder`` by one of this module's writers."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_records(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Return one row per WARC record, with the size and SHA-256 digest computed from its stored payload."""
    schema = StructType.fromDDL(_RECORD_SCHEMA + ", payload binary" * with_payload)
    paths = (
        archives.select("path")
        .repartition(get_shuffle_partitions(archives), "path")
        .distinct()
    )
    return paths.mapInArrow(partial(_read_records, to_arrow_schema(schema)), schema)


def deduplicate_archives(
    archives: DataFrame, folder: str, min_payload_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Rewrite archives to a new folder, replacing duplicate payloads with revisit records, and return the manifest.

    Among responses with identical payloads of at least ``min_payload_bytes``, the one with the smallest ``page_id``
    is kept as the original (nulls last, ties broken by date and record id). The duplicates become revisits that keep
    their id and HTTP headers, drop their payload and reference the original. Existing revisits are redirected to the
    original too. All other records are kept.
    """
    headers = stage(read_records(archives))
    responses = headers.where(
        (F.col("record_type") == "response")
        & (F.col("payload_bytes") >= min_payload_bytes)
    )
    sort_key = F.struct(
        F.col("page_id").isNull(),
        "page_id",
        "date",
        "record_id",
        "path",
        "position",
        "url",
    )
    aggregates = F.min(sort_key).alias("first"), F.count("*").alias("copies")
    duplicates = add_group_aggregates(
        responses,
        "payload_digest",
        "record_id",
        *aggregates,
        having=F.col("copies") > 1,
    )
    duplicates = duplicates.where(
        (F.col("path") != F.col("first.path"))
        | (F.col("position") != F.col("first.position"))
    )

    existing_revisits = headers.where(F.col("record_type") == "revisit").select(
        "path", "position", "refers_to_id"
    )
    redirects = duplicates.select(
        F.col("record_id").alias("refers_to_id"), "payload_digest", "first"
    ).distinct()
    edit_cols = [
        "path",
        "position",
        "payload_digest",
        "first.record_id",
        "first.url",
        "first.date",
    ]
    edits = duplicates.select(*edit_cols).union(
        existing_revisits.join(redirects, "refers_to_id").select(*edit_cols)
    )
    # Add a sentinel row per archive, sorted before its edits, so that archives without edits are still copied.
    rewrite_plan = archives.select("path").unionByName(edits, allowMissingColumns=True)
    rewrite_plan = rewrite_plan.repartition(
        get_shuffle_partitions(archives), "path"
    ).sortWithinPartitions("path", "position")
    return _commit(
        rewrite_plan.mapInArrow(
            partial(_rewrite_archives, folder, _utc_timestamp()), _MANIFEST_SCHEMA
        ),
        folder,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the response and revisit records, filling each revisit's payload columns from its original.

    Adds ``refers_to``, the original's ``page_id``. These columns are null if the original is missing from the archives.
    """
    records = stage(records.where(F.col("record_type").isin("response", "revisit")))
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    original = F.struct(F.col("page_id").alias("refers_to"), *payload_cols)
    originals = responses.groupBy(F.col("record_id").alias("refers_to_id")).agg(
        F.min(original).alias("original")
    )
    referenced = originals.join(
        revisits.select("refers_to_id").distinct(), "refers_to_id", "semi"
    )
    resolved = attach(
        revisits.drop(*payload_cols),
        referenced.select("refers_to_id", "original.*"),
        ["refers_to_id"],
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _utc_timestamp() -> str:
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def _commit(manifest: DataFrame, folder: str) -> DataFrame:
    manifest.write.parquet(f"{folder}/manifest")
    return list_archives(manifest.sparkSession, folder)


def _write_responses(
    folder: str, date: str, archive_bytes: int, batches: Batches
) -> Batches:
    records = (_build_response_record(*page, date) for page in iter_rows(batches))
    for first_record in records:
        yield pa.RecordBatch.from_pylist(
            [write_archive(folder, chain([first_record], records), date, archive_bytes)]
        )


def _build_response_record(
    page_id: int | None, url: bytes, payload: bytes, date: str
) -> Record:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return Record([], http_headers.encode() + payload).with_fields(
        {
            "WARC-Type": "response",
            "WARC-Record-ID": new_record_id(),
            "WARC-Date": date,
            "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
            "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
            PAGE_ID_FIELD: None if page_id is None else str(page_id),
            "Content-Type": "application/http; msgtype=response",
        }
    )


def _read_records(schema: pa.Schema, batches: Batches) -> Batches:
    rows = (
        _record_to_row(path, *indexed_record)
        for (path,) in iter_rows(batches)
        for indexed_record in enumerate(read_archive(path))
    )
    for chunk in chunked(
        rows, _BATCH_BYTES, lambda row: _HEADER_BYTES + row["payload_bytes"]
    ):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _record_to_row(path: str, position: int, record: Record) -> dict:
    page_id, (_, payload) = record.get(PAGE_ID_FIELD), record.split()
    return {
        "path": path,
        "position": position,
        "record_type": record.get("WARC-Type"),
        "record_id": record.get("WARC-Record-ID"),
        "page_id": int(page_id) if page_id else None,
        "url": record.get("WARC-Target-URI"),
        "date": record.get("WARC-Date"),
        "refers_to_id": record.get("WARC-Refers-To"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload,
    }


def _rewrite_archives(folder: str, date: str, batches: Batches) -> Batches:
    for path, rows in groupby(iter_rows(batches), itemgetter(0)):
        edits = (row[1:] for row in rows if row[1] is not None)
        yield pa.RecordBatch.from_pylist(
            [
                write_archive(
                    folder, _apply_edits(read_archive(path), edits), date, math.inf
                )
            ]
        )


def _apply_edits(records: Iterator[Record], edits: Iterator[tuple]) -> Iterator[Record]:
    edit = next(edits, None)
    for position, record in enumerate(records):
        if edit and edit[0] == position:
            record = _build_revisit_record(record, *edit[1:])
            edit = next(edits, None)
        if record.get("WARC-Type") != "warcinfo":
            yield record


def _build_revisit_record(
    record: Record, digest: str, original_id: str, original_url: str, original_date: str
) -> Record:
    return Record(record.fields, record.split()[0]).with_fields(
        {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": original_url,
            "WARC-Refers-To-Date": original_date,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Truncated": "length",
        }
    )
