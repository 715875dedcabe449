"""Spark session configuration tuned for the jobs. The library also works with any other session."""

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Above 2,000 shuffle partitions Spark reports average block sizes, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid a sort when staging a table with only a few partition values.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # By default, listing a partitioned store would launch one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # A run has more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.Lock()
_active_setting_values: dict[tuple[SparkSession, str], list[str]] = {}


def build_session(
    app_name: str = "gatehouse",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as ``10MB`` in bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. If overrides overlap, the last to exit restores the original value."""
    with _lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        values = _active_setting_values.setdefault((spark, key), [previous_value])
        values.insert(0, value)
    try:
        yield
    finally:
        with _lock:
            values.remove(value)
            if len(values) == 1:
                del _active_setting_values[spark, key]
            spark.conf.set(key, values[0])
