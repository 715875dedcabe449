"""Tests for the upload queries, using Python's CSV parser as the reference implementation."""

import csv
import io
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import date

import pytest
from pyspark.sql import functions as F

from gatehouse.functions.text import MISSING_MARKERS
from gatehouse.plans.cleaning import clean_text_first, write_cleaning
from gatehouse.queries import files, streams
from gatehouse.runtime.actions import create_small_dataframe
from gatehouse.schema import CLEANED_COLUMNS, SALE_COLUMNS
from gatehouse.sources.layers import OutputFolder
from gatehouse.sources.tables import load_policy, load_uploads
from gatehouse.sources.uploads import KNOWN_COLUMNS, parse_uploads
from gatehouse.streaming.backfill import backfill
from gatehouse.streaming.uploads import load_arriving_files
from tests.support import assert_same_rows, read_rows, read_stored_records

SALE_RECORD = "2012-01,BEDOK,3 ROOM,19,STREET 1,01 TO 03,67,Improved,1979,230000"


@dataclass
class Upload:
    file_id: int
    received: date
    content: str
    header: list
    records: list

    def field(self, record, name):
        index = self.header.index(name) if name in self.header else len(record)
        return (
            record[index]
            if index < len(record) and record[index] not in MISSING_MARKERS
            else None
        )

    @property
    def fitting(self):
        return [record for record in self.records if len(record) <= len(self.header)]

    @property
    def malformed_months(self):
        months = (self.field(record, "month") for record in self.fitting)
        return sum(
            month is not None and not re.fullmatch("[0-9]{4}-(0?[1-9]|1[0-2])", month)
            for month in months
        )

    @property
    def missing(self):
        return sorted(set(SALE_COLUMNS) - set(self.header))

    @property
    def loadable(self):
        return (
            not self.missing
            and self.fitting == self.records
            and not self.malformed_months
        )

    def sales(self, columns):
        """Yield the parsed month and the requested columns for each record from 2012 through 2016."""
        for record in self.records:
            month = self.field(record, "month")
            if month and "2012" <= month[:4] <= "2016":
                yield date(int(month[:4]), int(month[5:]), 1), *(
                    self.field(record, name) for name in columns
                )


@pytest.fixture
def uploads(data_dir):
    parsed = []
    for row in read_rows(data_dir, "csv_uploads"):
        buffer = io.StringIO(
            row["content"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        header, *records = [record for record in csv.reader(buffer) if record] or [[]]
        parsed.append(
            Upload(
                row["file_id"],
                row["received_at"].date(),
                row["content"],
                header,
                records,
            )
        )
    return parsed


def test_read_csv_uploads(spark, data_dir, uploads):
    expected = [
        (upload.file_id, *(upload.field(record, name) for name in KNOWN_COLUMNS))
        for upload in uploads
        for record in upload.fitting
    ]
    assert_same_rows(files.read_csv_uploads(spark, data_dir), expected)


def test_upload_preflight_check(spark, data_dir, uploads):
    def build_expected_row(upload):
        original_file_id = min(
            other.file_id for other in uploads if other.content == upload.content
        )
        return (
            upload.file_id,
            len(upload.records),
            sum(len(record) < len(upload.header) for record in upload.records),
            len(upload.records) - len(upload.fitting),
            upload.malformed_months,
            upload.missing,
            upload.loadable,
            None if original_file_id == upload.file_id else original_file_id,
        )

    assert_same_rows(
        files.upload_preflight_check(spark, data_dir), map(build_expected_row, uploads)
    )


def test_upload_header_drift(spark, data_dir, uploads):
    dates_by_header = defaultdict(list)
    for upload in uploads:
        if upload.header:
            dates_by_header[tuple(upload.header)].append(upload.received)
    required = set(SALE_COLUMNS)
    expected = [
        (
            ",".join(header),
            len(dates),
            min(dates),
            max(dates),
            sorted(required - set(header)),
            sorted(set(header) - required),
        )
        for header, dates in dates_by_header.items()
    ]
    assert_same_rows(files.upload_header_drift(spark, data_dir), expected)


def test_stream_csv_ingest(spark, data_dir, uploads):
    unique_uploads = {upload.content: upload for upload in uploads if upload.loadable}
    expected = [
        sale
        for upload in unique_uploads.values()
        for sale in upload.sales(KNOWN_COLUMNS[1:])
    ]
    assert_same_rows(streams.stream_csv_ingest(spark, data_dir), expected)


def test_clean_with_extra_columns(spark, data_dir, uploads):
    valid_uploads = [upload for upload in uploads if upload.loadable]
    extra_columns = sorted(
        {name for upload in valid_uploads for name in upload.header}
        - {*CLEANED_COLUMNS, "remarks"}
    )
    columns = [*SALE_COLUMNS[1:], "remarks"]
    sanitized_columns = [*columns, *(f"other_{i}" for i in range(len(extra_columns)))]
    sales = [
        sale
        for upload in valid_uploads
        for sale in upload.sales([*columns, *extra_columns])
    ]
    combined_df = create_small_dataframe(
        spark,
        sales,
        ", ".join(["month date", *(f"{name} string" for name in sanitized_columns)]),
    )
    expected_df = clean_text_first(
        combined_df, load_policy(spark, data_dir)
    ).cleaned.select(*CLEANED_COLUMNS, "remarks")
    assert_same_rows(files.clean_with_extra_columns(spark, data_dir), expected_df)


@pytest.mark.parametrize(
    "query",
    [
        files.read_csv_uploads,
        files.upload_preflight_check,
        files.clean_with_extra_columns,
        "stream",
    ],
)
def test_upload_content_is_read_only_once(
    spark, awkward_dir, tmp_path, monkeypatch, query
):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf
    def count_read(content):
        read_count.add(1)
        return content

    def with_read_counter(df):
        return df.withColumn("content", count_read("content"))

    uploads_df = load_uploads(spark, awkward_dir)
    if query == "stream":
        backfill(
            [uploads_df],
            f"{tmp_path}/inbox",
            lambda stream_df: load_arriving_files(
                with_read_counter(stream_df), str(tmp_path)
            ),
        )
    else:
        monkeypatch.setattr(
            files, "load_uploads", lambda *_: with_read_counter(uploads_df)
        )
        query(spark, awkward_dir).collect()
    assert read_count.value == uploads_df.count()


def parse_upload_contents(spark, *contents):
    return parse_uploads(
        create_small_dataframe(
            spark, enumerate(contents), "file_id long, content string"
        )
    )


def test_records_with_too_many_fields_are_quarantined_with_raw_text(spark):
    result = parse_upload_contents(spark, "town,block\nA,1\nB,2,3\nC")
    assert_same_rows(
        result.records.select("file_id", "block", "town"),
        [(0, "1", "A"), (0, None, "C")],
    )
    rejected_df = result.long_records.select(
        "file_id", "block", "town", "raw_record", "fail_reason"
    )
    assert_same_rows(rejected_df, [(0, "2", "B", "B,2,3", "too_many_fields")])


def test_large_file_is_parsed_across_multiple_tasks(spark, as_if_large):
    blocks = [f"{i},\n{i}" for i in range(52_000)]
    content = "\n".join(["block", *(f'"{block}"' for block in blocks)])
    parsed_pdf = (
        parse_upload_contents(spark, content, "block\n7")
        .records.select("block", F.input_file_name().alias("task"))
        .toPandas()
    )
    assert sorted(parsed_pdf.block) == sorted([*blocks, "7"])
    assert parsed_pdf.task.value_counts(normalize=True).max() < 0.2


def test_wide_file_preserves_all_fields(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gatehouse.sources.uploads.OWN_COLUMNS", 2)
    extra_columns = [f"note {i:05d}" for i in range(21_000)]
    lines = [
        ",".join([*SALE_COLUMNS, "remarks", *extra_columns]),
        *(f"{SALE_RECORD},r{',' * len(extra_columns)}{x}" for x in "aAz"),
    ]
    result = parse_upload_contents(spark, "\n".join(lines))
    sales_df = result.sales_with_all_columns(
        result.files.select("file_id"), preferred=["remarks"]
    )
    assert (
        write_cleaning(clean_text_first(sales_df), OutputFolder(spark, str(tmp_path)))[
            "failed_duplicates"
        ]
        == 1
    )
    cleaned_rows = [
        (sale["remarks"], sale["other_columns"])
        for sale in read_stored_records(tmp_path / "cleaned")
    ]
    assert sorted(cleaned_rows) == [
        ("R", '{"note 20999":"A"}'),
        ("R", '{"note 20999":"Z"}'),
    ]


def test_unknown_columns_are_included_in_all_outputs_and_dedup_key(spark, tmp_path):
    header = ",".join([*SALE_COLUMNS, "Remarks,remarks,agent.id,fail_reason"])
    result = parse_upload_contents(
        spark, "\n".join([header, *(f"{SALE_RECORD},{x},b,c,d" for x in "aAz")])
    )
    cleaning_result = clean_text_first(
        result.sales_with_all_columns(result.files.select("file_id"))
    )
    folder = OutputFolder(spark, str(tmp_path))

    row_counts = write_cleaning(cleaning_result, folder)
    assert (row_counts["cleaned"], row_counts["failed_duplicates"]) == (2, 1)
    for name in row_counts:
        assert {"remarks", "Remarks_2", "agent.id", "fail_reason_2"} < set(
            folder.read(name).columns
        )
