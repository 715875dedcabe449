"""Helpers for running Spark actions concurrently and converting small results to DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(*actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in input order. Exceptions are raised only after all actions have finished.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    action: Callable[[str, Item], Result], items: Mapping[str, Item]
) -> dict[str, Result]:
    """Apply ``action`` to each (name, item) pair concurrently and return the results keyed by name."""
    return dict(
        zip(
            items,
            run_concurrently(
                *(partial(action, name, item) for name, item in items.items())
            ),
        )
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)
