"""Tests for the CSV batch jobs and the datasets they write."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatehouse import CsvSource, run_cleaning, run_full, run_ingest, run_transform
from gatehouse.cli import main
from gatehouse.operators.ordering import sort_and_checkpoint
from gatehouse.plans import audits
from gatehouse.plans.cleaning import clean_text_first, clean_text_last
from gatehouse.runtime.actions import create_small_dataframe
from gatehouse.schema import SALE_COLUMNS
from gatehouse.sources import layers
from gatehouse.sources.csv_files import read_csv, write_csv
from gatehouse.sources.layers import OutputFolder
from tests.support import SALE, assert_same_rows, records, read_stored_records

SALE_TEXT = SALE | {"month": "2012-01"}


def write_csv_extract(path, overrides, columns=SALE_COLUMNS):
    """Write a CSV file with one row per entry in ``overrides``, applied to the default sale, and return its path."""
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(SALE_TEXT | override for override in overrides)
    return str(path)


@pytest.fixture
def sources(tmp_path):
    """Return CSV sources with two valid sales and one rejected row per gate (two identical rows for deduplication)."""
    early_overrides = [
        {"month": "2011-12"},
        {},
        {},
        {},
        {"town": " BEDOK"},
        {"floor_area_sqm": "unknown"},
    ]
    late_overrides = [
        {"month": "2013-1", "resale_price": 235_000, "remaining_lease": "70"},
        {"month": "2012-02", "street_name": 'THE "OLD",\nROAD'},
        {"block": "7", "resale_price": 5},
        {"month": "2017-01"},
        {"month": "NA"},
    ]
    return [
        CsvSource(
            write_csv_extract(tmp_path / "early.csv", early_overrides),
            start_month=date(2012, 1, 1),
        ),
        CsvSource(
            write_csv_extract(
                tmp_path / "late.csv",
                late_overrides,
                ["remaining_lease", *reversed(SALE_COLUMNS)],
            )
        ),
    ]


def test_full_run(spark, sources, tmp_path):
    output_dir = tmp_path / "out"
    report = run_full(spark, sources, str(output_dir))

    assert report.written == {
        name: len(read_stored_records(output_dir / name))
        for name in layers.FULL_RUN_DATASETS
    }
    assert [report.written[name] for name in layers.FULL_RUN_DATASETS] == [
        8,
        3,
        2,
        2,
        1,
        1,
        2,
        1,
        1,
        5,
    ]
    assert list(report.ingest.cut_off.values()) == [1, 0]
    assert (report.ingest.first_month, report.ingest.last_month) == (
        date(2012, 1, 1),
        date(2013, 1, 1),
    )
    price_stats = next(
        row for row in report.profile if row.column_name == "resale_price"
    )
    assert (price_stats.row_count, price_stats.duplicate_rows, price_stats.median) == (
        8,
        2,
        230_000,
    )

    assert read_stored_records(output_dir / "failed_validation")[0]["town"] == " BEDOK"
    assert (
        read_stored_records(output_dir / "failed_transform_duplicates")[0][
            "resale_identifier"
        ]
        == "S0192301A"
    )
    assert read_stored_records(output_dir / "transformed") == read_stored_records(
        output_dir / "hashed"
    )
    first_row, second_row = read_stored_records(output_dir / "hashed")
    assert (first_row["street_name"], second_row["remaining_lease"]) == (
        'THE "OLD",\nROAD',
        "65 Years 0 Months",
    )
    assert "resale_identifier" not in first_row


def test_rerun_succeeds_after_failure_between_writes(
    spark, sources, tmp_path, monkeypatch
):
    def fail_on_hashed_write(rows, path, notes):
        if path.endswith(layers.HASHED):
            Path(path, "_temporary").mkdir(parents=True)
            Path(path, "part-99999.csv").write_text(
                "left over\nfrom the stopped attempt\n"
            )
            raise OSError("the cluster went away")
        return write_csv(rows, path, notes)

    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(layers, "write_csv", fail_on_hashed_write)
        run_full(spark, sources[:1], str(output_dir))
    report = run_full(spark, sources, str(output_dir))
    assert (
        OutputFolder(spark, str(output_dir)).count(layers.FULL_RUN_DATASETS)
        == report.written
    )
    assert len(read_stored_records(output_dir / "hashed")) == 2


def test_full_and_cleaning_jobs_report_stddev_of_numeric_strings(spark, tmp_path):
    values = [
        (200_000, "60", 1970),
        (300_000, " 70 ", 1974),
        (400_000, "8e1", 1978),
        ("junk", "NA", ""),
    ]
    overrides = [
        dict(zip(("resale_price", "floor_area_sqm", "lease_commence_date"), sale))
        for sale in values
    ]
    source = CsvSource(write_csv_extract(tmp_path / "in.csv", overrides))
    full_report = run_full(spark, [source], f"{tmp_path}/a", stop_after_cleaning=True)
    for report in (
        full_report,
        run_cleaning(spark, f"{tmp_path}/a/combined", f"{tmp_path}/b"),
    ):
        stddevs = {
            row.column_name: row.std for row in report.profile if row.std is not None
        }
        assert stddevs == {
            "resale_price": 100_000,
            "floor_area_sqm": 10,
            "lease_commence_date": 4,
        }


def test_failed_write_preserves_existing_layer(spark, tmp_path):
    write_csv(spark.range(3), f"{tmp_path}/layer")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_csv(spark.range(3).select(1 / F.col("id")), f"{tmp_path}/layer")
    assert len(read_stored_records(tmp_path / "layer")) == 3
    assert [path.name for path in tmp_path.iterdir()] == ["layer"]


@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_ingest_preserves_quoted_line_breaks_and_strips_mixed_line_endings(
    spark, tmp_path, header_end
):
    quoted_values = ["x\r\ny", "x\ny", "x\ry", "\r\n"]
    lines = [f'2012-01,"{text}","{text}"' for text in quoted_values] + [
        "2012-01,a ,NA",
        "",
        "2012-01,b, c ",
        "2012-01,short",
    ]
    content = f"month,town,block{header_end}" + "".join(
        line + end for end in ("\r\n", "\n") for line in lines
    )
    (tmp_path / "in.csv").write_bytes(content.encode())
    run_ingest(spark, [CsvSource(str(tmp_path / "in.csv"))], str(tmp_path))
    expected = [
        *((text, text) for text in quoted_values),
        ("a ", None),
        ("b", " c "),
        ("short", None),
    ] * 2
    assert_same_rows(
        read_csv(spark, str(tmp_path / "combined"), verbatim=True).drop("month"),
        expected,
    )


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_explicit_line_ending_preserves_trailing_quoted_carriage_return(
    spark, tmp_path, end
):
    (tmp_path / "in.csv").write_bytes(f'month,town{end}2012-01,"x\r"{end}'.encode())
    run_ingest(
        spark, [CsvSource(str(tmp_path / "in.csv"), line_end=end)], str(tmp_path)
    )
    assert read_csv(spark, str(tmp_path / "combined")).first().town == "x\r"


@pytest.mark.parametrize("flags", [[], ["--single-line"]])
def test_large_file_is_ingested_by_multiple_tasks(spark, tmp_path, configure, flags):
    configure("spark.sql.files.maxPartitionBytes", "16k")
    assert (
        main(
            [
                "ingest",
                *flags,
                "--output",
                str(tmp_path),
                write_csv_extract(tmp_path / "in.csv", [{}] * 1000),
            ]
        )
        == 0
    )
    assert len(list(tmp_path.glob("combined/part-*"))) >= 4
    assert len(read_stored_records(tmp_path / "combined")) == 1000


def test_standalone_jobs_read_upstream_layers(spark, sources, tmp_path):
    folder = OutputFolder(spark, str(tmp_path / "out"))
    run_ingest(spark, sources, folder.root)
    with pytest.raises(FileNotFoundError):
        audits.reconcile_cleaning(folder)
    cleaning_report = run_cleaning(spark, folder.path("combined"), folder.root)
    transform_report = run_transform(spark, folder.path("cleaned"), folder.root)

    assert cleaning_report.rows_in == sum(cleaning_report.written.values()) == 8
    assert transform_report.rows_in == 3
    assert transform_report.written == {
        "failed_transform_duplicates": 1,
        "transformed": 2,
        "hashed": 2,
    }
    assert [
        sale["resale_identifier"]
        for sale in read_stored_records(folder.path("transformed"))
    ] == ["S0192302A", "S0192301A"]
    assert (
        read_stored_records(folder.path("hashed"))[1]["remaining_lease"]
        == "65 YEARS 0 MONTHS"
    )
    assert audits.reconcile_cleaning(folder).first().balanced
    assert (
        not audits.reconcile_cleaning(folder, layers.FULL_RUN_REJECTS).first().balanced
    )


def test_invalid_row_masks_outlier_only_when_cleaning_runs_last(spark):
    overrides = [{"block": str(i), "resale_price": 300_000.0} for i in range(20)]
    overrides += [
        {"block": "A", "resale_price": 400_000.0},
        {"resale_price": 9e6, "floor_area_sqm": 500.0},
    ]
    sales_df = records(spark, overrides)
    assert (
        clean_text_first(sales_df).cleaned.count(),
        clean_text_last(sales_df).cleaned.count(),
    ) == (20, 21)


def test_malformed_month_fails_ingest_and_preserves_existing_layer(
    spark, sources, tmp_path
):
    run_ingest(spark, sources, str(tmp_path))
    malformed_source = CsvSource(
        write_csv_extract(tmp_path / "faulty.csv", [{}, {"month": "2012-13"}])
    )
    with pytest.raises(Exception, match="malformed month: 2012-13"):
        run_ingest(spark, [malformed_source], str(tmp_path))
    assert len(read_stored_records(tmp_path / "combined")) == 8


def test_ingest_pads_missing_fields_and_fails_on_extra_fields(spark, tmp_path):
    source_path = tmp_path / "ragged.csv"
    source_path.write_text(
        '\N{BYTE ORDER MARK}month,town,block\r\n2012-01,"A,B,C"\r\n\r\n2012-02,D,7\r\n',
        encoding="utf-8",
    )
    run_ingest(spark, [CsvSource(str(source_path))], str(tmp_path))
    assert [
        (sale["town"], sale["block"])
        for sale in read_stored_records(tmp_path / "combined")
    ] == [("A,B,C", ""), ("D", "7")]

    source_path.write_text("month,town,block\n2012-01,A,B,7\n")
    with pytest.raises(
        Exception, match="more fields than the header has: 2012-01,A,B,7"
    ):
        run_ingest(spark, [CsvSource(str(source_path))], str(tmp_path))


def test_source_supports_custom_month_column_and_start_month(spark, tmp_path):
    path = write_csv_extract(
        tmp_path / "sales.csv",
        [{"sold": "2013-05"}, {"sold": "2014-05"}],
        ["sold", *SALE_COLUMNS[1:]],
    )
    report = run_ingest(
        spark,
        [CsvSource(path, date(2014, 1, 1), "sold", multiline=False)],
        str(tmp_path),
    )
    assert report.ingest.cut_off == {path: 1}
    assert [sale["month"] for sale in read_stored_records(tmp_path / "combined")] == [
        "2014-05-01"
    ]
    with pytest.raises(ValueError, match="no column 'month'"):
        run_ingest(spark, [CsvSource(path)], str(tmp_path))


def test_read_fails_on_mismatched_headers_within_source(spark, sources, tmp_path):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


def test_empty_dataset_is_written_with_header(spark, tmp_path):
    assert (
        write_csv(
            records(spark, [{}]).select("town", "block").filter("block = 'none'"),
            str(tmp_path),
        )
        == 0
    )
    assert [part.read_text() for part in tmp_path.glob("part-*")] == ["town,block\n"]


def test_csv_round_trip_of_nulls_empty_strings_and_null_markers(spark, tmp_path):
    sales_df = records(
        spark,
        [{"town": None, "block": "", "street_name": "NA", "flat_model": ' a "b"'}],
    )
    write_csv(
        sales_df.select("town", "block", "street_name", "flat_model"), str(tmp_path)
    )
    assert [part.read_text().splitlines()[1] for part in tmp_path.glob("part-*")] == [
        ',"",NA," a ""b"""'
    ]
    assert_same_rows(read_csv(spark, str(tmp_path)), [(None, None, None, ' a "b"')])
    assert_same_rows(
        read_csv(spark, str(tmp_path), verbatim=True), [(None, "", "NA", ' a "b"')]
    )


def test_part_files_preserve_sort_order_when_read_in_filename_order(
    spark, tmp_path, as_if_large
):
    write_csv(sort_and_checkpoint(spark.range(5000), [F.desc("id")]), str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert [int(row["id"]) for row in read_stored_records(tmp_path)] == list(
        reversed(range(5000))
    )


def test_cli_run_and_audit(spark, sources, tmp_path, capsys):
    output_args = ["--output", str(tmp_path / "out")]
    assert (
        main(["run", *output_args, f"{sources[0].path}@2012-01", sources[1].path]) == 0
    )
    assert "1 rows cut off from" in capsys.readouterr().out
    assert main(["audit", *output_args]) == 0

    folder = OutputFolder(spark, output_args[1])
    run = layers.Run.that_wrote(spark, folder.path("cleaned"))
    folder.write({"failed_duplicates": folder.read("failed_anomalies")}, run)
    assert main(["audit", *output_args]) == 1


def test_audit_passes_after_ingest_and_prints_sample_rows(
    spark, sources, tmp_path, capsys
):
    output_args = ["--output", str(tmp_path / "out")]
    assert main(["audit", *output_args]) == 1
    run_ingest(spark, sources, output_args[1])
    assert main(["audit", *output_args]) == 0
    assert "ANG MO KIO" in capsys.readouterr().out


def test_audit_fails_on_stale_layers(spark, sources, tmp_path):
    output_dir = str(tmp_path / "out")
    run_full(spark, sources, output_dir)
    run_full(spark, sources, output_dir, stop_after_cleaning=True)
    stale_datasets = audits.find_stale_datasets(OutputFolder(spark, output_dir))
    assert stale_datasets == [
        "hashed",
        "transformed",
        "failed_transform_duplicates",
        "failed_records",
    ]
    assert main(["audit", "--output", output_dir]) == 1


def test_identifier_audit_detects_invalid_prefix_duplicates_and_plaintext_leak(
    spark, tmp_path
):
    def make_layer_df(**columns):
        rows = [(SALE["month"], *row) for row in zip(*columns.values())]
        return create_small_dataframe(
            spark,
            rows,
            ", ".join(["month date", *(f"{name} string" for name in columns)]),
        )

    folder = OutputFolder(spark, str(tmp_path))
    plaintext_ids = ["S0192301A", "X0192301A"]
    hashed_df = make_layer_df(
        resale_identifier=plaintext_ids, resale_identifier_hashed=["a" * 64] * 2
    )
    folder.write(
        {
            "transformed": make_layer_df(resale_identifier=plaintext_ids),
            "hashed": hashed_df,
        }
    )
    audit_df = audits.audit_identifiers(folder).select(
        "dataset", "all_unique", "format_ok", "has_plain_identifier"
    )
    assert_same_rows(
        audit_df, [("transformed", True, False, True), ("hashed", False, True, True)]
    )


@pytest.mark.parametrize(
    "size, positions",
    [(0, []), (7, range(1, 8)), (12, [1, 2, 3, 4, 5, 8, 9, 10, 11, 12])],
)
def test_preview_shows_head_and_tail_of_combined_layer_without_overlap(
    spark, tmp_path, size, positions
):
    folder = OutputFolder(spark, str(tmp_path))
    sales_df = records(spark, [{"block": f"{size - i:02d}"} for i in range(size)])
    folder.write({"combined": sales_df.select(*SALE_COLUMNS)})
    preview_df = audits.preview_layers(folder).select(
        "dataset", "row_position", "total_rows", "block"
    )
    assert_same_rows(
        preview_df,
        [("combined", position, size, f"{position:02d}") for position in positions],
    )


def test_cli_stages_with_custom_code_lists(spark, tmp_path):
    code_lists_path = tmp_path / "lists.csv"
    code_lists_path.write_text(
        "field_name,allowed_value\ntown,NA\nflat_type,3 ROOM\nflat_model,IMPROVED\ntown,ALDER\n"
    )
    source_path = write_csv_extract(
        tmp_path / "sales@home.csv", [{}, {"town": "Alder"}]
    )
    output_args = ["--output", str(tmp_path / "out")]
    for command in (
        ["ingest", source_path],
        ["clean", "--code-lists", str(code_lists_path)],
        ["transform"],
    ):
        assert main([*command, *output_args]) == 0
    assert [
        sale["town"] for sale in read_stored_records(tmp_path / "out" / "hashed")
    ] == ["ALDER"]
    assert [
        sale["town"]
        for sale in read_stored_records(tmp_path / "out" / "failed_validation")
    ] == ["ANG MO KIO"]
