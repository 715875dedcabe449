"""Tests for the side outputs that queries write to shared storage."""

import pyarrow.parquet as pq
import pytest

from gatehouse.plans.audits import preview_layers
from gatehouse.queries import files, gates, models, runs
from gatehouse.schema import SALE_COLUMNS
from gatehouse.sources.layers import FULL_RUN_DATASETS, OutputFolder
from tests.support import records, read_stored_records


@pytest.fixture
def output(spark, tmp_path, configure):
    """Return a function that finds the query's single output directory with a given prefix."""
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", str(tmp_path))

    def find_output_dir(prefix):
        (output_dir,) = tmp_path.glob(f"{prefix}-*")
        return output_dir

    return find_output_dir


@pytest.mark.parametrize(
    ("query", "quarantine"),
    [
        (gates.validation_gate, "failed_validation"),
        (gates.cleaning_gate, "failed_cleaning"),
        (gates.business_key_dedup, "failed_duplicates"),
        (gates.price_anomaly_gate, "failed_anomalies"),
        (gates.identifier_dedup, "failed_transform_duplicates"),
    ],
)
def test_gate_quarantines_rejected_rows_with_all_columns(
    spark, awkward_dir, output, query, quarantine
):
    reasons = [
        row.fail_reason
        for row in query(spark, awkward_dir).select("fail_reason").dropna().collect()
    ]
    rejected_rows = read_stored_records(output(quarantine))
    assert sorted(record["fail_reason"] for record in rejected_rows) == sorted(reasons)
    assert set(SALE_COLUMNS) < set(rejected_rows[0])


def test_full_run_reconciles_row_counts_and_writes_sorted_output(
    spark, sample_dir, output, as_if_large
):
    runs.full_run(spark, sample_dir)
    datasets = {
        folder.name: read_stored_records(folder) for folder in output("run").iterdir()
    }
    assert set(datasets) == set(FULL_RUN_DATASETS)

    terminal_datasets = [
        name
        for name in datasets
        if name == "hashed" or name.startswith("failed_") and name != "failed_records"
    ]
    assert sum(len(datasets[name]) for name in terminal_datasets) == len(
        datasets["combined"]
    )
    sort_keys = [
        (sale["month"], sale["town"], not sale["block"], sale["block"])
        for sale in datasets["hashed"]
    ]
    assert (
        sort_keys == sorted(sort_keys) and datasets["transformed"] == datasets["hashed"]
    )


def test_exported_row_order_matches_returned_positions(
    spark, awkward_dir, output, as_if_large
):
    positions = (
        files.sorted_export(spark, awkward_dir)
        .select("row_position", "record_id")
        .collect()
    )
    exported_ids = [
        int(sale["record_id"]) for sale in read_stored_records(output("sorted_export"))
    ]
    assert list(enumerate(exported_ids, 1)) == sorted(map(tuple, positions))


def test_price_model_is_saved_with_error_metrics(spark, sample_dir, output):
    predictions = models.price_prediction(spark, sample_dir).toPandas()
    errors = dict(spark.read.parquet(str(output("price_model") / "errors")).collect())
    assert errors["model"] == pytest.approx(
        (predictions.predicted_price / predictions.resale_price - 1).abs().median()
    )
    assert errors["model"] < errors["baseline"]


def get_part_file_extensions(folder):
    return {"".join(part_file.suffixes[-2:]) for part_file in folder.glob("*/part-*")}


def test_restarted_run_writes_gzipped_csv_matching_reported_counts(
    spark, awkward_dir, output
):
    counts = dict(
        runs.full_run_restart(spark, awkward_dir)
        .select("dataset", "row_count")
        .collect()
    )
    assert (
        get_part_file_extensions(output("raw"))
        == get_part_file_extensions(output("run"))
        == {".csv.gz"}
    )
    assert counts == {
        name: len(read_stored_records(output("run") / name))
        for name in FULL_RUN_DATASETS
    }


def test_chained_jobs_exchange_data_as_gzipped_csv(spark, awkward_dir, output):
    counts = dict(
        runs.staged_run_inventory(spark, awkward_dir)
        .select("dataset", "rows_after_transform")
        .collect()
    )
    assert get_part_file_extensions(output("run")) == {".csv.gz"}
    assert counts == {
        folder.name: len(read_stored_records(folder))
        for folder in output("run").iterdir()
    }


def test_preview_materializes_only_displayed_rows(spark, tmp_path, output):
    folder = OutputFolder(spark, str(tmp_path / "layers"))
    folder.write({"combined": records(spark, [{}] * 50).select(*SALE_COLUMNS)})
    assert [row.total_rows for row in preview_layers(folder).collect()] == [50] * 10
    assert (
        sum(
            pq.read_metadata(part_file).num_rows
            for part_file in output("scratch").rglob("*.parquet")
        )
        == 10
    )
