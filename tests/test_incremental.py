"""Tests for incremental tables with repeated, out-of-order and interrupted batches."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatehouse.incremental.history import build_price_history
from gatehouse.incremental.identifier_layer import IdentifierLayer
from gatehouse.incremental.merge import HighestPriceTable
from gatehouse.incremental.quarantine import Quarantine
from gatehouse.runtime.actions import create_small_dataframe
from gatehouse.runtime.files import HadoopPath
from gatehouse.sources import store
from gatehouse.sources.store import DatasetChange, KeyedTable, DatasetStore
from tests.support import (
    assert_same_rows,
    collect_column_by_id,
    make_price_overrides,
    records,
)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def stop(*_):
    raise OSError("the cluster went away")


def test_upserts_and_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "PARTS_PER_MERGE", 2)
    table = KeyedTable(
        DatasetStore(spark, str(tmp_path)),
        "rows",
        ["key"],
        F.isnull("key").cast("string"),
    )
    for step in range(4):
        batch_df = create_small_dataframe(
            spark, [(None, step), (step, step)], "key int, value int"
        )
        table.store.commit(
            f"step {step}", table.upsert(batch_df) | {"log": DatasetChange(batch_df)}
        )
        assert all(
            len(parts) <= 2
            for name in ("rows", "log")
            for parts in table.store.parts(name).values()
        )
    reopened = KeyedTable(DatasetStore(spark, str(tmp_path)), "rows", ["key"])
    assert_same_rows(reopened.read(), [(None, 3), (0, 0), (1, 1), (2, 2), (3, 3)])
    assert (
        reopened.store.read("rows").count(),
        reopened.store.read("log").count(),
    ) == (5, 8)
    assert [reopened.store.has_step(f"step {step}") for step in (0, 3, 4)] == [
        True,
        True,
        False,
    ]
    first_manifest, *_, last_manifest = sorted(tmp_path.glob("_manifests/*.json"))
    assert last_manifest.stat().st_size == first_manifest.stat().st_size


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = DatasetStore(spark, str(tmp_path))
    second_writer = DatasetStore(spark, str(tmp_path))
    first_writer.commit("first", {"rows": DatasetChange(spark.range(1))})
    with pytest.raises(FileExistsError):
        second_writer.commit("second", {"rows": DatasetChange(spark.range(2))})
    assert DatasetStore(spark, str(tmp_path)).read("rows").count() == 1
    assert not DatasetStore(spark, str(tmp_path)).has_step("second")


@pytest.mark.parametrize("order", ["aba", "bab"])
def test_merge_is_idempotent_and_order_independent(spark, tmp_path, order):
    batches = {
        "a": records(spark, [*make_price_overrides(200_000.0, None), {"block": "7"}]),
        "b": records(
            spark,
            [
                *make_price_overrides(250_000.0, 250_000.0, town=" ang mo kio"),
                {"block": "7"},
            ],
            first_id=4,
        ),
    }
    table = HighestPriceTable(spark, str(tmp_path))
    assert [table.merge(batches[name]) for name in order] == [True, True, False]
    assert_same_rows(
        table.winners().select("record_id", "records_seen"), [(4, 4), (3, 2)]
    )
    assert collect_column_by_id(table.losers(), "record_id") == [1, 2, 5, 6]
    assert set(collect_column_by_id(table.losers(), "fail_reason")) == {
        "duplicate_key_lower_price"
    }


def test_overlapping_batches_count_each_record_once(spark, tmp_path):
    sales_df = records(spark, make_price_overrides(200_000.0, 300_000.0, 250_000.0))
    table = HighestPriceTable(spark, str(tmp_path))
    assert table.merge(sales_df.filter("record_id < 3")) and table.merge(sales_df)
    assert_same_rows(table.winners().select("record_id", "records_seen"), [(2, 3)])
    assert collect_column_by_id(table.losers(), "record_id") == [1, 3]


def test_merge_reads_only_affected_month_partitions(spark, tmp_path):
    table = HighestPriceTable(spark, str(tmp_path))
    table.merge(records(spark, [{}, {}, *[{"month": date(2012, 2, 1)}] * 2]))
    february_files = list(tmp_path.glob("*/*/section=2012-02/*.parquet"))
    # Corrupt the February files so that the merge fails if it reads them.
    for path in february_files:
        path.write_text("damaged")
    assert len(february_files) == 2 and table.merge(records(spark, [{}], first_id=9))


def test_retraction_restores_superseded_records_and_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch
):
    valid_df = records(
        spark,
        [
            *make_price_overrides(100_000.0, 200_000.0),
            *make_price_overrides(500_000.0, block="7"),
            {"block": "9"},
        ],
    )
    invalid_df = records(
        spark,
        [
            *make_price_overrides(300_000.0),
            *make_price_overrides(400_000.0, block="7"),
            {"month": None},
        ],
        first_id=5,
    )
    table = HighestPriceTable(spark, str(tmp_path))
    assert table.retract(invalid_df).isEmpty()
    table.merge(valid_df.union(invalid_df))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopPath, "create_text", stop)
        table.retract(invalid_df)

    table = HighestPriceTable(spark, str(tmp_path))
    assert_same_rows(
        table.retract(invalid_df),
        [
            (5, 3e5, 2, 2e5, 2, "reinstated"),
            (3, 5e5, 3, 5e5, 1, "kept"),
            (7, 230_000.0, None, None, 0, "removed"),
        ],
    )
    assert_same_rows(
        table.winners().select("record_id", "records_seen"), [(2, 2), (3, 1), (4, 1)]
    )
    assert collect_column_by_id(table.losers(), "record_id") == [1]
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        table.retract(invalid_df).isEmpty()
        and get_file_mtimes(tmp_path) == mtimes_before
    )


def test_failed_merge_preserves_last_committed_state(spark, tmp_path, monkeypatch):
    HighestPriceTable(spark, str(tmp_path)).merge(
        records(spark, make_price_overrides(200_000.0))
    )
    second_batch_df = records(spark, make_price_overrides(300_000.0), first_id=2)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopPath, "create_text", stop)
        HighestPriceTable(spark, str(tmp_path)).merge(second_batch_df)

    table = HighestPriceTable(spark, str(tmp_path))
    assert (
        collect_column_by_id(table.winners(), "record_id") == [1]
        and table.losers().isEmpty()
    )
    assert table.merge(second_batch_df)
    assert (
        collect_column_by_id(table.winners(), "records_seen"),
        collect_column_by_id(table.losers(), "record_id"),
    ) == ([2], [1])


def test_price_history_handles_hot_key_with_identical_timestamps(spark, as_if_large):
    received_at = datetime(2012, 2, 1)
    rising_prices_df = records(
        spark,
        make_price_overrides(
            *(float(i // 2) for i in range(4000)), received_at=received_at
        ),
    )
    expected = [
        (2 * n + 1, 1, n + 1, float(n), received_at, received_at if n < 1999 else None)
        for n in range(2000)
    ]
    assert_same_rows(build_price_history(rising_prices_df), expected)


def test_late_arriving_sale_rebuilds_only_its_month_partition(spark, tmp_path):
    january, february, march = (date(2012, month, 1) for month in (1, 2, 3))
    layer = IdentifierLayer(spark, str(tmp_path))
    assert layer.add(records(spark, [{}, {"month": february}, {"month": None}])) == [
        january,
        february,
    ]
    february_mtimes = get_file_mtimes(tmp_path / "records" / f"month={february}")

    late_df = records(
        spark, [*make_price_overrides(330_000.0), {"month": march}], first_id=4
    )
    assert layer.add(late_df) == [january, march]
    assert (
        february_mtimes
        and get_file_mtimes(tmp_path / "records" / f"month={february}")
        == february_mtimes
    )
    assert collect_column_by_id(layer.records(), "resale_identifier") == [
        "S0192801A",
        "S0192302A",
        "S0192801A",
        "S0192303A",
    ]
    assert_same_rows(layer.changes(), [(1, january, "S0192301A", "S0192801A")])

    mtimes_before = get_file_mtimes(tmp_path)
    assert layer.add(late_df) == [] and get_file_mtimes(tmp_path) == mtimes_before


def test_replay_moves_recovered_records_once(spark, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path))
    invalid_overrides = [
        {"town": " bedok", "storey_range": "4-6"},
        {"town": " Atlantis", "storey_range": "4 to 6"},
    ]
    sales_df = records(spark, [{}, *invalid_overrides])
    for _ in range(2):
        quarantine.admit("first", sales_df)

    assert collect_column_by_id(quarantine.replay(), "new_reason") == [
        None,
        "invalid_town;",
    ]
    assert collect_column_by_id(quarantine.passed(), "storey_range") == [
        "01 TO 03",
        "04 TO 06",
    ]
    assert collect_column_by_id(quarantine.rejected(), "town") == [" Atlantis"]

    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        collect_column_by_id(quarantine.replay(), "record_id") == [3]
        and get_file_mtimes(tmp_path) == mtimes_before
    )
