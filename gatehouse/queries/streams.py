"""Queries that backfill the streaming jobs from a stored table.

The table is split into two deliveries. Each job stops after the first and resumes from its checkpoint for the second.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gatehouse.operators.columns import union_tables
from gatehouse.queries.deliveries import split_deliveries
from gatehouse.queries.runs import clean_extracts
from gatehouse.runtime.scratch import new_unique_path
from gatehouse.schema import FAIL_REASON, SALE_COLUMNS
from gatehouse.sources.tables import load_policy, load_records, load_uploads
from gatehouse.streaming import aggregates
from gatehouse.streaming.alerts import (
    build_price_baseline,
    raise_price_alerts,
    read_price_alerts,
)
from gatehouse.streaming.backfill import backfill
from gatehouse.streaming.gates import read_routed_sales, route_through_gates
from gatehouse.streaming.state import use_rocksdb_state_store
from gatehouse.streaming.uploads import load_arriving_files, read_upload_outputs


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads, deduplicating files by content and quarantining bad ones, and return the combined layer."""
    combined_df, _ = read_upload_outputs(
        spark,
        _run_stream_to_completion(load_uploads(spark, data_dir), load_arriving_files),
    )
    return combined_df


def stream_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all passed and rejected records written by streaming validation and cleaning."""
    job = partial(route_through_gates, policy=load_policy(spark, data_dir))
    routed_df = union_tables(
        read_routed_sales(
            spark, _run_stream_to_completion(load_records(spark, data_dir), job)
        )
    )
    return routed_df.select("record_id", *SALE_COLUMNS, "remaining_lease", FAIL_REASON)


def stream_highest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priced record per business key after all records have been processed."""
    with use_rocksdb_state_store(spark):
        root = _run_stream_to_completion(
            load_records(spark, data_dir), aggregates.track_highest_prices
        )
    return aggregates.read_highest_prices(spark, root)


def stream_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean prices used to build identifiers, with and without late-arriving sales."""
    root = _run_stream_to_completion(
        load_records(spark, data_dir), aggregates.track_monthly_averages
    )
    return aggregates.read_monthly_averages(spark, root)


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation reject rate over sliding seven-day windows of arrival time."""
    job = partial(aggregates.track_reject_rate, policy=load_policy(spark, data_dir))
    return aggregates.read_reject_rate(
        spark, _run_stream_to_completion(load_records(spark, data_dir), job)
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each record with an anomalous price, using the full run's cleaned layer as the baseline."""
    job = partial(
        raise_price_alerts,
        baseline=build_price_baseline(clean_extracts(spark, data_dir).cleaned),
    )
    return read_price_alerts(
        spark, _run_stream_to_completion(load_records(spark, data_dir), job)
    )


def _run_stream_to_completion(
    source_df: DataFrame, job: Callable[[DataFrame, str], DataStreamWriter]
) -> str:
    """Run the streaming job over all of ``source_df`` in a new folder and return the folder's path."""
    root = new_unique_path(source_df.sparkSession, "stream")
    backfill(
        split_deliveries(source_df),
        f"{root}/inbox",
        lambda stream_df: job(stream_df, root),
    )
    return root
