"""Build a sharded training mix from raw documents.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the tables described
in :mod:`gatehouse.llm.queries`. Each stage's output is materialised before the next stage starts.

All stages process the full text, pass through extra columns regardless of name, and return empty output for empty
input. Documents with null or empty text pass all three filters and are dropped during mixing, as they have no words.
A null source is treated as a regular source, a null language has no effect, and rows with a null ID are never treated
as duplicates. Among rows with the same ID, the first in text order is kept. The final stage adds or overwrites
``slot`` and ``shard``.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gatehouse.llm import decontamination, minhash, mixing, sharding, toxicity
from gatehouse.llm.queries import TRAINING_MIX, TRAINING_SHARDS
from gatehouse.runtime.files import HadoopPath
from gatehouse.runtime.scratch import stage_with_cleanup
from gatehouse.runtime.session import build_session
from gatehouse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels table and drop documents classified as toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return minhash.drop_near_duplicates(
        docs, minhash.MinHashSettings(shingle_words=5, similarity_percent=80)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop benchmark-contaminated documents and remove benchmark passages from the rest."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mixing.mix(docs, TRAINING_MIX)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to a training shard."""
    return sharding.assign_shards(docs, TRAINING_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table and return the result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_with_cleanup(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages and write the shards. Fail fast if the output directory already exists."""
    parser = argparse.ArgumentParser(
        description="From raw documents to a sharded training mix."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="a new folder, which gets one subfolder of Parquet files per shard",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    if HadoopPath(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    sharding.write_shards(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
