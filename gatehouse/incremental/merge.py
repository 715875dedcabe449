"""A persisted table of the highest-priced sale per business key."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.columns import normalize_text, union_tables
from gatehouse.operators.duplicates import (
    DUPLICATE_KEY,
    highest_price_record_id,
    winning_records,
)
from gatehouse.operators.sieve import Sieve, fingerprint
from gatehouse.runtime.scratch import scratch_scope, stage, stage_and_observe
from gatehouse.schema import BUSINESS_KEY, FAIL_REASON, PRICE, SALE_COLUMNS
from gatehouse.sources.layers import FAILED_DUPLICATES
from gatehouse.sources.store import (
    DatasetChange,
    KeyedTable,
    DatasetStore,
    month_partition,
)

WINNERS = "winners"

_RECORD = ("record_id", *SALE_COLUMNS)


class _StagedBatch(NamedTuple):
    """Staged records with their row count, month partitions, and a predicate for their record ID range."""

    rows: DataFrame
    size: int
    months: list[str]
    in_id_range: Column


class HighestPriceTable:
    """The highest-priced record and total record count for each normalised business key.

    Merges are idempotent and independent of record order and batching. The sale month is part of the key, so an update
    reads and writes only the batch's month partitions. Each update is a single atomic commit to a
    :class:`~gatehouse.sources.store.DatasetStore`, so the last committed version stays readable if an update fails.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._store = DatasetStore(spark, root)
        self._winners = KeyedTable(
            self._store, WINNERS, BUSINESS_KEY, month_partition()
        )

    def winners(self) -> DataFrame:
        """Return the highest-priced record per key as of the latest commit."""
        return self._winners.read()

    def losers(self) -> DataFrame:
        """Return one row per duplicate record, whether rejected on arrival or superseded later."""
        return self._store.read(FAILED_DUPLICATES)

    def merge(self, batch: DataFrame) -> bool:
        """Merge the batch's records that are not already stored, and return whether there were any.

        Only the affected keys are upserted, and earlier batches are not reprocessed. Records with a unique key
        skip deduplication and are shuffled only when written to their month partition.
        """
        tracking_columns = {
            "records_seen": F.lit(1).cast("long"),
            "is_new": F.lit(True),
        }
        with scratch_scope(self._store.spark):
            staged_batch = _stage_records(normalize_text(batch.select(*_RECORD)))
            incoming, existing_tables = staged_batch.rows, []
            if table_exists := self._store.holds(WINNERS):
                new_records = incoming.join(
                    _select_ids_for_join(self._stored_near(staged_batch)),
                    "record_id",
                    "anti",
                )
                # The count shuffles only IDs. Full rows are joined only if the batch mixes new and existing records.
                if not (new_count := new_records.count()):
                    return False
                incoming = (
                    stage(new_records) if new_count < staged_batch.size else incoming
                )
                existing_tables = [self._store.read(WINNERS, staged_batch.months)]
            incoming = incoming.withColumns(tracking_columns)
            duplicate_filter = Sieve.of_repeated(
                BUSINESS_KEY, incoming, *existing_tables
            ).staged()
            candidates = duplicate_filter.caught(incoming)
            if table_exists:
                existing_matches = self._winners.read(
                    staged_batch.months, duplicate_filter.caught
                )
                candidates = stage(
                    candidates.unionByName(
                        existing_matches.withColumn("is_new", F.lit(False))
                    )
                )
            agg_exprs = F.sum("records_seen").alias("records_seen"), F.bool_or(
                "is_new"
            ).alias("is_new")
            deduplicated = stage(winning_records(candidates, BUSINESS_KEY, *agg_exprs))
            duplicates = candidates.join(
                _select_ids_for_join(deduplicated), "record_id", "anti"
            )
            self._commit(
                "merge",
                deduplicated.filter("is_new").unionByName(
                    duplicate_filter.missed(incoming)
                ),
                duplicates,
            )
        return staged_batch.size > 0

    def retract(self, batch: DataFrame) -> DataFrame:
        """Delete the batch's records, leaving the table as if they had never been merged.

        Returns one row per affected key with its old and new record ID and price, its remaining ``records_seen``,
        and a ``change`` of ``removed``, ``reinstated`` or ``kept``. Records that are not stored are ignored.
        Only affected keys are recomputed; other rows in their month partitions are copied without a shuffle.
        """
        if not self._store.holds(WINNERS):
            self.merge(batch.limit(0))
        staged_batch = _stage_records(batch.select("record_id", "month"))
        to_delete = self._stored_near(staged_batch).select(
            "record_id", "month", fingerprint(BUSINESS_KEY)
        )
        to_delete, _, months, _ = _stage_records(
            to_delete.join(_select_ids_for_join(staged_batch.rows), "record_id", "semi")
        )
        key_filter = Sieve.of_fingerprints(BUSINESS_KEY, to_delete).staged()
        existing_duplicates = self._store.read(FAILED_DUPLICATES, months)
        candidates = union_tables(
            [
                self._winners.read(months, key_filter.caught),
                key_filter.caught(existing_duplicates),
            ]
        ).select(*_RECORD)
        delete_flags = (
            to_delete.select("record_id").distinct().withColumn("goes", F.lit(True))
        )
        candidates = stage(
            candidates.join(delete_flags.hint("merge"), "record_id", "left")
        )
        is_retained = F.col("goes").isNull()
        key_summary = winning_records(
            candidates,
            BUSINESS_KEY,
            highest_price_record_id(is_retained).alias("new_record_id"),
            F.max(F.when(is_retained, F.col(PRICE))).alias("new_price"),
            F.count_if(is_retained).alias("records_seen"),
            F.bool_or(~is_retained).alias("touched"),
        )
        key_summary = key_summary.withColumnsRenamed(
            {"record_id": "old_record_id", PRICE: "old_price"}
        )
        key_summary, affected_key_count = stage_and_observe(
            key_summary, F.count_if("touched")
        )
        if affected_key_count:
            remaining_keys = key_summary.filter(F.col("records_seen") > 0)
            upserts = remaining_keys.withColumnsRenamed(
                {"new_record_id": "record_id", "new_price": PRICE}
            )
            duplicates = candidates.filter(is_retained).join(
                _select_ids_for_join(upserts), "record_id", "anti"
            )
            unchanged_records = self._winners.read(months, key_filter.missed)
            unchanged_duplicates = key_filter.missed(existing_duplicates)
            self._commit(
                "retraction",
                upserts,
                duplicates,
                months,
                unchanged_records,
                unchanged_duplicates,
            )

        change_type = F.when(F.col("records_seen") == 0, "removed")
        change_type = change_type.when(
            F.col("new_record_id") != F.col("old_record_id"), "reinstated"
        ).otherwise("kept")
        output_columns = (
            "old_record_id",
            "old_price",
            "new_record_id",
            "new_price",
            "records_seen",
        )
        return key_summary.filter("touched").select(
            *output_columns, change_type.alias("change")
        )

    def _stored_near(self, batch: _StagedBatch) -> DataFrame:
        """Read stored records in the batch's months and ID range. Records ever written to ``WINNERS`` may repeat."""
        tables = [
            self._store.read(name, batch.months).select(*_RECORD)
            for name in (WINNERS, FAILED_DUPLICATES)
        ]
        return union_tables(tables).filter(batch.in_id_range)

    def _commit(
        self,
        label: str,
        upserts: DataFrame,
        duplicates: DataFrame,
        replaces: Collection[str] = (),
        unchanged_records: DataFrame | None = None,
        unchanged_duplicates: DataFrame | None = None,
    ) -> None:
        duplicates = duplicates.select(
            *_RECORD, F.lit(DUPLICATE_KEY).alias(FAIL_REASON)
        )
        duplicates_change = DatasetChange(
            duplicates, month_partition(), replaces, carried=unchanged_duplicates
        )
        upsert_changes = self._winners.upsert(
            upserts.select(*_RECORD, "records_seen"), replaces, unchanged_records
        )
        self._store.commit(
            label, upsert_changes | {FAILED_DUPLICATES: duplicates_change}
        )


def _stage_records(records: DataFrame) -> _StagedBatch:
    """Stage the records and collect batch metrics in a single pass."""
    metrics = (
        F.count("*"),
        F.array_join(F.collect_set(month_partition()), " "),
        F.min("record_id"),
        F.max("record_id"),
    )
    staged, row_count, months, min_id, max_id = stage_and_observe(records, *metrics)
    return _StagedBatch(
        staged,
        row_count,
        months.split(),
        F.col("record_id").between(F.lit(min_id), F.lit(max_id)),
    )


def _select_ids_for_join(records: DataFrame) -> DataFrame:
    """Select IDs with a sort-merge join hint. They compress so well that Spark would otherwise broadcast millions."""
    return records.select("record_id").hint("merge")
