"""Backfill a streaming job from historical data."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

# Approximate micro-batch input size per cluster core.
BATCH_BYTES_PER_CORE = 256 * 1024**2


def backfill(
    input_dfs: Iterable[DataFrame],
    landing_dir: str,
    job: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Append each input to ``landing_dir`` and run ``job`` on that directory until all available data is processed.

    The job stops after every input and resumes from its checkpoint, as it would under a scheduler. A large
    input spans several micro-batches.
    """
    for input_df in input_dfs:
        input_df.write.parquet(landing_dir, mode="append")
        spark = input_df.sparkSession
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        stream_df = (
            spark.readStream.schema(input_df.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(landing_dir)
        )
        job(stream_df).trigger(availableNow=True).start().awaitTermination()
