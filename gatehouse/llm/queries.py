"""Queries that run each corpus operator on a data directory and return a compact per-row summary.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``labels`` (doc_id, toxic), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm import (
    chat,
    decontamination,
    minhash,
    mixing,
    pii,
    quality,
    sharding,
    substring_dedup,
    toxicity,
    warc,
)
from gatehouse.llm.columns import utf8_bytes, word_count
from gatehouse.llm.pii_patterns import PATTERN_KINDS
from gatehouse.operators.columns import with_columns_evaluated_once
from gatehouse.runtime.scratch import new_unique_path, scratch_scope, stage
from gatehouse.sources.tables import read_table

TRAINING_MIX = mixing.MixSettings(
    mixing.cycling_weights((5, 2, 1)), volume=1.5, max_epochs=2
)
TRAINING_SHARDS = range(64)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a summary of the matched items and a contamination flag."""
    overlap_df = decontamination.find_overlap(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_items = _array_size("item_ids").alias("n_items")
    digest = _sha256(F.array_join("item_ids", ",")).alias("items_sha256")
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", "longest_match"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, deduplicate the archives and read back each page's record."""
    output_dir = new_unique_path(spark, "archives")
    with scratch_scope(spark) as scratch:
        archives = warc.deduplicate_archives(
            warc.write_pages(read_table(spark, data_dir, "pages"), f"{scratch}/crawl"),
            output_dir,
        )
    records_df = warc.resolve_revisits(warc.read_records(archives))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return removal counts and a hash of the remaining bytes."""
    n_bytes = F.length(utf8_bytes("text")).cast("long")
    return substring_dedup.deduplicate_substrings(
        _read_documents(spark, data_dir)
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        _sha256(F.col("kept_bytes")).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by two-word shingles and flag the document kept from each cluster."""
    clustered_df = minhash.find_near_duplicates(
        _read_documents(spark, data_dir), minhash.MinHashSettings(shingle_words=2)
    )
    return clustered_df.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a quarter of the documents for evaluation."""
    docs_df = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_toxicity(
        docs_df, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs_df, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, along with counts and a hash of its pattern matches."""
    docs_df = _read_documents(spark, data_dir)
    pattern_matches = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return _array_size(
            F.filter(pattern_matches, lambda span: span.kind == kind)
        ).alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.detect_pii(docs_df, pii.fit_entity_model(docs_df)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        _sha256(serialize_spans(pattern_matches)).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with their lookup table slot and training shard."""
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), TRAINING_SHARDS
    )


def formatted_conversations(turns_df: DataFrame) -> DataFrame:
    """Format each conversation, parse it back and return counts and hashes of its turns and loss text.

    Hashing needs the full input, so this is the only place where split conversations are reassembled.
    """
    parts_df = chat.format_conversations(turns_df)
    parts_df = with_columns_evaluated_once(
        parts_df,
        trained=chat.extract_loss_text(F.col("formatted"), F.col("loss_spans")),
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("part", "formatted", "trained"))
    )
    concat_exprs = [
        F.array_join(sorted_parts[name], "") for name in ("formatted", "trained")
    ]
    conversations_df = parts_df.filter(~F.col("divided")).select(
        "conv_id", "formatted", "trained"
    )
    conversations_df = conversations_df.union(
        parts_df.filter("divided").groupBy("conv_id").agg(*concat_exprs)
    )

    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return with_columns_evaluated_once(
        conversations_df, turns=chat.parse_turns(F.col("formatted"))
    ).select(
        "conv_id",
        _array_size("turns").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        _sha256(F.col("trained")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and its language and source thresholds."""
    quality_df = quality.assess_quality(
        read_table(spark, data_dir, "documents"), with_text=False
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs_df = read_table(spark, data_dir, "documents")
    sizes_df = stage(
        docs_df.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    )
    return mixing.allocate_budget(sizes_df, F.col("words"), TRAINING_MIX).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
