"""Helpers for building and inspecting small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gatehouse.runtime.actions import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "key",
    "data",
    "node",
    "range",
    "offset",
    "left",
    "limits",
    "signals",
    "a.b",
)


def create_documents_df(
    spark, texts, ids=None, num_partitions=3, lang=None, source=None
):
    """Create a documents DataFrame, with IDs from 0 unless ``ids`` is given. ``lang`` and ``source`` may be lists."""
    langs = lang or ["en"] * len(texts)
    sources = source or ["web"] * len(texts)
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (*row, None if row[1] is None else len(row[1]))
        for row in zip(ids, texts, langs, sources, strict=True)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def with_conflicting_columns(df, *output_columns):
    """Add ``CONFLICTING_COLUMNS`` and ``output_columns``, each with its own name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def preserves_conflicting_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def generate_text(seed, num_words, vocab_size=5000):
    """Generate pseudo-words from simple syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(num_words))


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_execution(df):
    return any(
        node in get_executed_plan(df)
        for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def _make_word(word_id):
    syllables = [
        "ba",
        "ke",
        "li",
        "mo",
        "nu",
        "pa",
        "re",
        "si",
        "to",
        "vu",
        "da",
        "fe",
        "gi",
        "ho",
        "ju",
        "wa",
        "ze",
    ]
    word = ""
    while word_id or not word:
        word_id, digit = divmod(word_id, len(syllables))
        word += syllables[digit]
    return word
