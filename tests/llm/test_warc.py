import gzip
import hashlib
from pathlib import Path

import pytest

from gatehouse.llm import queries, queries_sql, warc
from gatehouse.llm.warc_format import IDENTICAL_PAYLOAD_PROFILE, read_archive
from gatehouse.runtime.actions import create_small_dataframe
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows

# All pages and URLs are synthetic. This payload contains text that mimics a WARC record boundary.
EDGE_CASE_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0" + generate_text(
    1, 30
)


def pages(spark, rows):
    return create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def read_archive_records(archives_df):
    return [
        record for row in archives_df.collect() for record in read_archive(row.path)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir),
        queries_sql.ARCHIVED_PAGES,
        sample_dir,
    )


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large):
    long_text = generate_text(2, 200_000)
    rows = [
        (5, "http://a.example/é b\r\nWARC-Type: x", EDGE_CASE_TEXT, "revisit", 2),
        (2, None, EDGE_CASE_TEXT, "response", None),
        (2, None, EDGE_CASE_TEXT, "revisit", 2),
        (None, "", EDGE_CASE_TEXT, "revisit", 2),
        (6, "u", None, "response", None),
        (7, "u", "", "response", None),
        *((page_id, "u", "x" * 99, "response", None) for page_id in (8, 9)),
        (10, "u", "é" * 50, "response", None),
        (12, "u", long_text, "response", None),
        (13, "u", long_text, "revisit", 12),
        *((page_id, "u", "é" * 50, "revisit", 10) for page_id in range(100, 600)),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [row[:3] for row in rows]), "path", "payload"
    )
    crawl_df = warc.write_pages(pages_df, f"{tmp_path}/crawl", archive_bytes=30_000)
    assert crawl_df.count() > 3
    archives_df = warc.deduplicate_archives(crawl_df, f"file://{tmp_path}/deduplicated")
    resolved_df = warc.resolve_revisits(
        warc.read_records(archives_df, with_payload=True)
    )
    payloads = [(row[2] or "").encode() for row in rows]
    assert_same_rows(
        resolved_df.select(
            "page_id", "payload", "payload_digest", "record_type", "refers_to"
        ),
        [
            (row[0], payload, hashlib.sha256(payload).hexdigest(), *row[3:])
            for row, payload in zip(rows, payloads)
        ],
    )


def test_revisit_records_have_updated_headers_and_no_payload(spark, tmp_path):
    crawl_df = warc.write_pages(
        pages(spark, [(n, f"http://{n}.example/", EDGE_CASE_TEXT) for n in (1, 2)]),
        f"{tmp_path}/crawl",
    )
    records = read_archive_records(
        warc.deduplicate_archives(crawl_df, f"{tmp_path}/deduplicated")
    )
    record_types = ("response", "revisit", "warcinfo")
    (response,), (revisit,), warcinfo_records = (
        [record for record in records if record.get("warc-type") == record_type]
        for record_type in record_types
    )
    assert revisit.split() == (response.split()[0], b"")
    assert revisit.get("WARC-Profile") == IDENTICAL_PAYLOAD_PROFILE
    assert revisit.get("WARC-Refers-To") == response.get("WARC-Record-ID")
    assert revisit.get("WARC-Refers-To-Target-URI") == "http://1.example/"
    assert revisit.get("WARC-Payload-Digest") == response.get("WARC-Payload-Digest")
    assert (
        revisit.get("WARC-Block-Digest")
        == f"sha256:{hashlib.sha256(revisit.block).hexdigest()}"
    )
    assert revisit.get("WARC-Warcinfo-ID") in {
        warcinfo.get("WARC-Record-ID") for warcinfo in warcinfo_records
    }


def test_existing_revisits_resolve_to_new_canonical_record(spark, tmp_path):
    first_crawl_df = warc.write_pages(
        pages(spark, [(5, "u", EDGE_CASE_TEXT), (6, "u", EDGE_CASE_TEXT)]),
        f"{tmp_path}/first",
    )
    second_crawl_df = warc.write_pages(
        pages(spark, [(1, "u", EDGE_CASE_TEXT)]), f"{tmp_path}/second"
    )
    combined_df = warc.deduplicate_archives(
        warc.deduplicate_archives(first_crawl_df, f"{tmp_path}/once").union(
            second_crawl_df
        ),
        f"{tmp_path}/twice",
    )
    resolved_df = warc.resolve_revisits(warc.read_records(combined_df))
    assert_same_rows(
        resolved_df.select("page_id", "refers_to"), [(1, None), (5, 1), (6, 1)]
    )


def test_ignores_orphan_file_from_failed_task(spark, tmp_path):
    (archive,) = warc.write_pages(
        pages(spark, [(1, "u", "x")]), f"{tmp_path}/crawl"
    ).collect()
    (tmp_path / "crawl" / "stray.warc.gz").write_bytes(Path(archive.path).read_bytes())
    assert (
        warc.read_records(warc.list_archives(spark, f"{tmp_path}/crawl"))
        .filter("page_id = 1")
        .count()
        == 1
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_third_party_archives_and_rejects_truncated_files(tmp_path, pack):
    record_bytes = b"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n two\r\ncontent-length: 4\r\n\r\nbody\r\n\r\n"
    path = tmp_path / "foreign.warc"
    path.write_bytes(pack(record_bytes * 2))
    actual = [
        (record.get("Note"), record.split()) for record in read_archive(str(path))
    ]
    assert actual == [("one two", (b"", b"body"))] * 2
    # Deliberately truncate the second record.
    path.write_bytes(pack(record_bytes + record_bytes[:-6]))
    with pytest.raises(ValueError, match="incomplete"):
        list(read_archive(str(path)))


def test_empty_input_produces_no_archives(spark, tmp_path):
    archives_df = warc.deduplicate_archives(
        warc.write_pages(pages(spark, []), f"{tmp_path}/crawl"),
        f"{tmp_path}/deduplicated",
    )
    assert warc.resolve_revisits(warc.read_records(archives_df)).collect() == []
