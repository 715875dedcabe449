"""State store configuration for streaming aggregations."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from gatehouse.runtime.session import setting

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use the RocksDB state store for streams first started in this context, so state can exceed the heap size."""
    return setting(spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
