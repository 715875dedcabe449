"""Verify that streaming jobs produce the same output regardless of batch boundaries or where they fail."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from gatehouse.operators.columns import union_tables
from gatehouse.runtime.actions import create_small_dataframe
from gatehouse.runtime.files import HadoopPath
from gatehouse.schema import SALE_COLUMNS
from gatehouse.sources.store import DatasetStore
from gatehouse.sources.tables import load_policy, load_records, load_uploads
from gatehouse.streaming import aggregates
from gatehouse.streaming.alerts import (
    build_price_baseline,
    raise_price_alerts,
    read_price_alerts,
)
from gatehouse.streaming.backfill import backfill
from gatehouse.streaming.gates import read_routed_sales, route_through_gates
from gatehouse.streaming.uploads import load_arriving_files, read_upload_outputs
from tests.support import assert_same_rows, make_price_overrides, records

JOBS = {
    "gates": (
        load_records,
        route_through_gates,
        lambda spark, root: union_tables(read_routed_sales(spark, root)),
    ),
    "uploads": (
        load_uploads,
        load_arriving_files,
        lambda spark, root: union_tables(read_upload_outputs(spark, root)),
    ),
    "highest prices": (
        load_records,
        lambda stream_df, root, policy: aggregates.track_highest_prices(
            stream_df, root
        ),
        aggregates.read_highest_prices,
    ),
    "monthly averages": (
        load_records,
        aggregates.track_monthly_averages,
        aggregates.read_monthly_averages,
    ),
    "reject rate": (
        load_records,
        aggregates.track_reject_rate,
        aggregates.read_reject_rate,
    ),
}


@pytest.mark.parametrize(("load", "job", "read"), JOBS.values(), ids=JOBS)
def test_recovers_from_failures_before_and_after_batch_commit(
    spark, awkward_dir, tmp_path, monkeypatch, load, job, read
):
    df = load(spark, awkward_dir)
    policy = load_policy(spark, awkward_dir)
    original_create_text = HadoopPath.create_text

    def run_backfill(name, deliveries):
        backfill(
            deliveries,
            f"{tmp_path}/{name}-inbox",
            partial(job, root=f"{tmp_path}/{name}", policy=policy),
        )

    def fail_before_commit(*_):
        raise OSError("the cluster went away")

    def fail_after_commit(*args):
        original_create_text(*args)
        raise OSError("the cluster went away")

    *interrupted_deliveries, final_delivery = (
        df.filter(df[0] % 3 == 0),
        df.filter(df[0] % 3 > 0),
        df.filter(df[0] % 3 < 0),
    )
    for delivery, inject_failure in zip(
        interrupted_deliveries, (fail_before_commit, fail_after_commit)
    ):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="went away"
        ):
            patch.setattr(HadoopPath, "create_text", inject_failure)
            run_backfill("interrupted", [delivery])
    run_backfill("interrupted", [final_delivery])
    run_backfill("smooth", [df])
    assert_same_rows(
        read(spark, f"{tmp_path}/interrupted"), read(spark, f"{tmp_path}/smooth")
    )


def test_alerts_are_emitted_exactly_once_across_restarts(spark, tmp_path):
    baseline = build_price_baseline(
        records(spark, make_price_overrides(290_000.0, 300_000.0, 310_000.0))
    )
    deliveries = [
        records(spark, make_price_overrides(10_000.0, 269_999.0, 270_000.0, None)),
        records(spark, []),
        records(
            spark,
            make_price_overrides(330_001.0, town=" ang mo kio")
            + make_price_overrides(9e9, 1.0, town="BEDOK"),
            first_id=5,
        ),
    ]
    backfill(
        deliveries,
        f"{tmp_path}/inbox",
        partial(raise_price_alerts, root=str(tmp_path), baseline=baseline),
    )
    alerts_df = read_price_alerts(spark, str(tmp_path)).drop("resale_price")
    assert_same_rows(
        alerts_df,
        [(1, "floor", 3e5), (2, "low", 3e5), (5, "high", 3e5), (7, "floor", None)],
    )


def test_large_delivery_is_split_into_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gatehouse.streaming.backfill.BATCH_BYTES_PER_CORE", 1)
    delivery_df = records(spark, [{}] * 30).repartition(3)
    backfill(
        [delivery_df],
        f"{tmp_path}/inbox",
        partial(route_through_gates, root=str(tmp_path)),
    )
    assert DatasetStore(spark, str(tmp_path)).step_count == 3
    assert read_routed_sales(spark, str(tmp_path))[0].count() == 30


def test_invalid_files_are_quarantined_with_full_content_and_reasons(spark, tmp_path):
    header = ",".join(SALE_COLUMNS)
    contents = [
        f"{header}\n2012-01",
        f"{header}\n2012-01\nJanuary",
        "month\n2012-01,BEDOK",
        f"{header}\n2012-01",
    ]
    deliveries = [
        create_small_dataframe(spark, [upload], "file_id long, content string")
        for upload in enumerate(contents)
    ]
    job = partial(load_arriving_files, root=str(tmp_path))
    backfill([union_tables(deliveries[:3]), deliveries[3]], f"{tmp_path}/inbox", job)
    combined_df, quarantined_df = read_upload_outputs(spark, str(tmp_path))
    assert combined_df.count() == 1
    reasons = {1: "malformed_months;", 2: "missing_columns;long_records;"}
    assert_same_rows(
        quarantined_df,
        [(file_id, contents[file_id], reason) for file_id, reason in reasons.items()],
    )
