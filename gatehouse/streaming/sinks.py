"""Exactly-once sinks that write each micro-batch as a single commit to a dataset store."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gatehouse.runtime.scratch import scratch_scope
from gatehouse.sources.store import KeyedTable, DatasetStore

CURRENT = "current"


def build_batch_writer(
    stream_df: DataFrame,
    root: str,
    write_batch: Callable[[DataFrame, DatasetStore, str], None],
) -> DataStreamWriter:
    """Call ``write_batch`` once per micro-batch with the batch, the store at ``root`` and the commit label."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = DatasetStore(batch_df.sparkSession, root)
        commit_label = f"batch {batch_id}"
        if store.has_step(commit_label):
            # This batch was committed before a restart. Spark must still execute it to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, store, commit_label)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_location(root)
    )


def build_upsert_writer(
    aggregated_df: DataFrame,
    root: str,
    keys: Sequence[str],
    partition_expr: Column | None = None,
) -> DataStreamWriter:
    """Upsert a streaming aggregation into a table, writing only the keys that each micro-batch changed."""

    def upsert_batch(
        updates_df: DataFrame, store: DatasetStore, commit_label: str
    ) -> None:
        store.commit(
            commit_label,
            KeyedTable(store, CURRENT, keys, partition_expr).upsert(updates_df),
        )

    return build_batch_writer(aggregated_df, root, upsert_batch).outputMode("update")


def read_upserted_table(
    spark: SparkSession, root: str, keys: Sequence[str]
) -> DataFrame:
    """Read the table that :func:`build_upsert_writer` maintains at ``root``, as of the last committed micro-batch."""
    return KeyedTable(DatasetStore(spark, root), CURRENT, keys).read()


def checkpoint_location(root: str) -> str:
    """Return the checkpoint path, kept under ``root`` because batch IDs are only meaningful with their outputs."""
    return f"{root}/_checkpoint"
