"""Streaming ingestion of uploaded CSV files into the combined layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.runtime.scratch import stage
from gatehouse.schema import FAIL_REASON, OTHER_COLUMNS
from gatehouse.sources.layers import COMBINED
from gatehouse.sources.store import DatasetChange, DatasetStore
from gatehouse.sources.uploads import parse_uploads
from gatehouse.streaming.sinks import build_batch_writer

QUARANTINE_DIR = "set_aside"
SEEN_CONTENTS_DIR = "seen_contents"


def load_arriving_files(
    uploads: DataFrame, root: str, policy: Policy = DEFAULT_POLICY
) -> DataStreamWriter:
    """Append the sales from each new, valid file to the combined layer, and quarantine invalid files with a reason.

    Files are deduplicated by content, however often or late they are re-sent. Duplicates are detected with a table
    of digests, partitioned by first digit and updated in the same commit as the layer.
    """

    def load_batch(batch_df: DataFrame, store: DatasetStore, commit_label: str) -> None:
        parsed = parse_uploads(batch_df, keep_uploads=True)
        validation_result = parsed.inspection().staged()
        valid_files_df = parsed.files.join(validation_result.passed, "file_id", "semi")
        new_files_df = valid_files_df.groupBy("digest").agg(
            F.min("file_id").alias("file_id")
        )
        partition_expr = F.substring("digest", 1, 1)
        if store.holds(SEEN_CONTENTS_DIR):
            affected_partitions = [
                digit
                for (digit,) in parsed.files.select(partition_expr).distinct().collect()
            ]
            new_files_df = new_files_df.join(
                store.read(SEEN_CONTENTS_DIR, affected_partitions), "digest", "anti"
            )
        new_files_df = stage(new_files_df)

        changes = {
            COMBINED: DatasetChange(
                parsed.sales(new_files_df, policy).drop(OTHER_COLUMNS)
            ),
            QUARANTINE_DIR: DatasetChange(
                parsed.files.join(validation_result.rejected, "file_id").select(
                    "upload.*", FAIL_REASON
                )
            ),
            SEEN_CONTENTS_DIR: DatasetChange(new_files_df, partition_expr),
        }
        store.commit(commit_label, changes)

    return build_batch_writer(uploads, root, load_batch)


def read_upload_outputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read the combined layer and the quarantined files, both as of the same micro-batch."""
    store = DatasetStore(spark, root)
    return store.read(COMBINED), store.read(QUARANTINE_DIR)
