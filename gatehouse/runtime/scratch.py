"""Intermediate tables staged in the cluster's shared directory.

A result that several outputs depend on is materialized once as Parquet under
``spark.checkpoint.dir``. Unlike caching, this survives executor loss, truncates
the lineage, and lets later passes read only the columns they need.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from gatehouse.functions.names import column
from gatehouse.runtime.files import HadoopPath
from gatehouse.runtime.session import setting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Maximum concurrent partition writers per task. Beyond this, the task sorts its remaining rows, which may spill.
MAX_OPEN_PARTITIONS = 16

_lock = threading.RLock()
_application_scratch: dict[str, str] = {}
_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)


class MeasuredTable(NamedTuple):
    """A staged table with its exact row count and estimated in-memory size."""

    rows: DataFrame
    row_count: int
    size_in_bytes: int


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    with _lock:
        shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if sc.getCheckpointDir() is None:
            if not shared_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(shared_dir or _get_local_folder(spark))
        return (shared_dir or sc.getCheckpointDir()).rstrip("/")


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Use a new scratch directory for tables staged inside the block, and delete it on exit.

    Tables staged outside any scope back lazy results, so they are kept until the application ends.
    """
    scratch_dir = new_unique_path(spark, "scratch")
    token = _scoped_scratch.set(scratch_dir)
    try:
        yield scratch_dir
    finally:
        _scoped_scratch.reset(token)
        HadoopPath(spark, scratch_dir).remove()


def stage(df: DataFrame, section: str | None = None) -> DataFrame:
    """Materialize ``df`` and return a scan of the stored result. Row order is not preserved.

    ``section`` names a low-cardinality partition column, so that filters on it benefit from partition pruning.
    """
    return _store(df, _get_scratch_folder(df.sparkSession), section)


def stage_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build``, cleaning up its intermediate tables and each step's shuffle files."""
    scratch_dir = _get_scratch_folder(spark)
    with scratch_scope(spark), setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        return _store(build(), scratch_dir)


def stage_and_observe(
    df: DataFrame, *metrics: Column, section: str | None = None
) -> tuple:
    """Stage ``df`` and return it, followed by the value of each aggregate metric observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(str(i)) for i, metric in enumerate(metrics))
    )
    staged_df = stage(observed_df, section)
    values = observation.get
    return staged_df, *(values[str(i)] for i in range(len(metrics)))


def stage_and_measure(df: DataFrame) -> MeasuredTable:
    """Stage ``df``, collecting its row count and estimated size during the write."""
    row_size = sum(
        _estimate_size_bytes(column(field.name), field.dataType) for field in df.schema
    )
    staged_df, row_count, total_size = stage_and_observe(
        df, F.count("*"), F.sum(F.lit(row_size))
    )
    return MeasuredTable(staged_df, row_count, total_size or 0)


def write_partitioned(df: DataFrame, path: str, section: str) -> None:
    """Write Parquet partitioned by ``section``, using concurrent writers to avoid sorting first."""
    with setting(df.sparkSession, OPEN_FILES_SETTING, str(MAX_OPEN_PARTITIONS)):
        df.write.parquet(path, partitionBy=section)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that partition IDs and row order are stable across later actions."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _get_local_folder(spark: SparkSession) -> str:
    temp_dir = tempfile.mkdtemp(prefix="gatehouse-")
    HadoopPath(spark, temp_dir).remove_at_exit()
    return temp_dir


def _store(df: DataFrame, scratch_dir: str, section: str | None = None) -> DataFrame:
    path = f"{scratch_dir}/{uuid4().hex}"
    if section is None:
        df.write.parquet(path)
    else:
        write_partitioned(df, path, section)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return (
        staged_df
        if section in (None, df.columns[-1])
        else staged_df.select(*map(column, df.columns))
    )


def _get_scratch_folder(spark: SparkSession) -> str:
    if scoped_dir := _scoped_scratch.get():
        return scoped_dir
    with _lock:
        root = get_shared_folder(spark)
        if root not in _application_scratch:
            _application_scratch[root] = new_unique_path(spark, "scratch")
            HadoopPath(spark, _application_scratch[root]).remove_at_exit()
        return _application_scratch[root]


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size within a row: 8 bytes, plus the payload for variable-length types."""
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return _estimate_size_bytes(F.to_json(value), StringType())
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value).cast("long"), F.lit(0)) + 8
    return 8
