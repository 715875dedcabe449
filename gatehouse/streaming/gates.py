"""Streaming validation and cleaning of sales records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gatehouse.operators.columns import union_tables
from gatehouse.operators.row_gates import clean, validate, with_remaining_lease
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.sources.store import DatasetChange, DatasetStore
from gatehouse.streaming.sinks import build_batch_writer


def route_through_gates(
    records: DataFrame, root: str, policy: Policy = DEFAULT_POLICY
) -> DataStreamWriter:
    """Append valid records to ``passed``, normalized and with their remaining lease, and quarantine the rest."""

    def route_batch(
        batch_df: DataFrame, store: DatasetStore, commit_label: str
    ) -> None:
        validation_result = validate(batch_df, policy)
        cleaning_result = clean(validation_result.passed, policy)
        passed_df = with_remaining_lease(cleaning_result.passed, policy)
        rejected_df = union_tables(
            [validation_result.rejected, cleaning_result.rejected]
        )
        store.commit(
            commit_label,
            {
                "passed": DatasetChange(passed_df),
                "rejected": DatasetChange(rejected_df),
            },
        )

    return build_batch_writer(records, root, route_batch)


def read_routed_sales(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read the passed and quarantined sales, both as of the same micro-batch."""
    store = DatasetStore(spark, root)
    return store.read("passed"), store.read("rejected")
