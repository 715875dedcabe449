"""Queries that run the batch jobs on the extracts, with gzipped CSV intermediates, and audit their outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.columns import union_tables
from gatehouse.plans import audits
from gatehouse.plans.cleaning import (
    CleaningResult,
    clean_text_first,
    run_cleaning,
    screen_sales,
    write_cleaning,
)
from gatehouse.plans.full import union_rejects, run_full
from gatehouse.plans.ingest import combine_extracts, run_ingest
from gatehouse.plans.transform import deduplicate_by_identifier, run_transform
from gatehouse.quality.gate_effects import compare_gate_orders, compute_publication_bias
from gatehouse.runtime.actions import run_concurrently, create_small_dataframe
from gatehouse.runtime.scratch import new_unique_path, scratch_scope
from gatehouse.schema import (
    CLEANED_COLUMNS,
    FAIL_REASON,
    HASHED_IDENTIFIER,
    IDENTIFIER,
    SALE_COLUMNS,
)
from gatehouse.sources import layers
from gatehouse.sources.extracts import CsvSource
from gatehouse.sources.layers import OutputFolder
from gatehouse.sources.tables import export_extracts, load_extracts, load_policy


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on CSV extracts and return the published hashed layer."""
    folder, sources = _prepare_run(spark, data_dir)
    run_full(spark, sources, folder.root, load_policy(spark, data_dir), compressed=True)
    return folder.read(layers.HASHED, verbatim=True).select(
        *CLEANED_COLUMNS, HASHED_IDENTIFIER
    )


def full_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a full run before publishing, restart it, and return the control totals of its ten outputs."""
    folder, sources = _prepare_run(spark, data_dir)
    policy = load_policy(spark, data_dir)
    run_full(
        spark, sources, folder.root, policy, stop_after_cleaning=True, compressed=True
    )
    run_full(spark, sources, folder.root, policy, compressed=True)
    return audits.compute_control_totals(folder, layers.FULL_RUN_DATASETS)


def full_run_cleaned_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full run's cleaned layer and four quarantine datasets, and return the cleaned layer."""
    cleaning_result = clean_extracts(spark, data_dir)
    write_cleaning(cleaning_result, _create_output_folder(spark))
    return cleaning_result.cleaned.select(*CLEANED_COLUMNS)


def full_run_failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records rejected by the full run's five quality gates and return their deduplicated union."""
    folder = _create_output_folder(spark)
    with scratch_scope(spark):
        cleaning_result = clean_extracts(spark, data_dir)
        dedup_result = deduplicate_by_identifier(cleaning_result.cleaned)
        folder.write(
            {
                **cleaning_result.rejects,
                layers.FAILED_TRANSFORM_DUPLICATES: dedup_result.rejected,
                layers.FAILED_RECORDS: union_rejects(cleaning_result, dedup_result),
            }
        )
    return folder.read(layers.FAILED_RECORDS, verbatim=True).select(
        *CLEANED_COLUMNS, IDENTIFIER, FAIL_REASON
    )


def full_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full run's record counts as a single row, without writing its layers."""
    combined_df, get_metrics = combine_extracts(load_extracts(spark, data_dir))
    cleaning_result = clean_text_first(combined_df, load_policy(spark, data_dir))
    dedup_result = deduplicate_by_identifier(cleaning_result.cleaned)
    dfs_by_metric = {
        "validation_failures": cleaning_result.rejects[layers.FAILED_VALIDATION],
        "cleaning_failures": cleaning_result.rejects[layers.FAILED_CLEANING],
        "duplicate_failures": cleaning_result.rejects[layers.FAILED_DUPLICATES],
        "anomaly_failures": cleaning_result.rejects[layers.FAILED_ANOMALIES],
        "transform_duplicates": dedup_result.rejected,
        "cleaned_records": dedup_result.rows,
        "transformed_records": dedup_result.passed,
        "hashed_records": dedup_result.passed,
        "total_failed_records": union_rejects(cleaning_result, dedup_result),
    }
    labels_df = union_tables(
        [df.select(F.lit(name).alias("figure")) for name, df in dfs_by_metric.items()]
    )
    return labels_df.agg(
        F.lit(get_metrics().row_count).cast("long").alias("original_records"),
        *(F.count_if(F.col("figure") == name).alias(name) for name in dfs_by_metric),
    )


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on CSV extracts, and return the combined layer."""
    return (
        _run_through_ingest(spark, data_dir)
        .read(layers.COMBINED, numbers=False)
        .select(*SALE_COLUMNS, "remaining_lease")
    )


def ingest_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the output folder's contents and missing datasets immediately after the ingest job."""
    return audits.audit_folder(_run_through_ingest(spark, data_dir))


def standalone_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on a stored combined layer, and return the cleaned layer."""
    folder = _run_through_cleaning(spark, data_dir, with_profile=True)
    return folder.read(layers.CLEANED, verbatim=True).select(*CLEANED_COLUMNS)


def standalone_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job on a stored cleaned layer, and return the transformed sales with their stored hashes.

    The transformed layer is left-joined to the hashed layer on all cleaned columns to expose wrong or missing hashes.
    """
    folder = _run_through_transform(spark, data_dir)
    transformed_df, hashed_df = (
        folder.read(name, verbatim=True) for name in (layers.TRANSFORMED, layers.HASHED)
    )
    join_key = F.struct(*CLEANED_COLUMNS).alias("sale")
    joined_df = transformed_df.select(join_key, IDENTIFIER).join(
        hashed_df.select(join_key, HASHED_IDENTIFIER), "sale", "left"
    )
    return joined_df.select("sale.*", IDENTIFIER, HASHED_IDENTIFIER)


def staged_run_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's row count after the cleaning job and after the transform job, or null if it is absent."""
    folder = _run_through_ingest(spark, data_dir)
    run_cleaning(
        spark,
        folder.path(layers.COMBINED),
        folder.root,
        load_policy(spark, data_dir),
        compressed=True,
    )
    cleaning_counts = folder.count(layers.STANDALONE_DATASETS)
    run_transform(spark, folder.path(layers.CLEANED), folder.root, compressed=True)
    transform_counts = folder.count(layers.STANDALONE_DATASETS)
    inventory = [
        (name, cleaning_counts[name], transform_counts[name])
        for name in layers.STANDALONE_DATASETS
    ]
    return create_small_dataframe(
        spark,
        inventory,
        "dataset string, rows_after_cleaning long, rows_after_transform long",
    )


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from the stored files to check that the cleaning job lost no rows."""
    return audits.reconcile_cleaning(_run_through_cleaning(spark, data_dir))


def cleaned_layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored cleaned layer's shape, null counts, town and flat type counts, and price statistics."""
    return audits.audit_cleaned_layer(_run_through_cleaning(spark, data_dir))


def quarantine_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five rejected records in each of the cleaning job's quarantine datasets."""
    return audits.preview_rejects(
        _run_through_cleaning(spark, data_dir), layers.STANDALONE_REJECTS
    )


def stored_layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three jobs and return row counts and sample rows for each layer and the identifier rejects."""
    return audits.preview_layers(_run_through_transform(spark, data_dir))


def identifier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the format, length and uniqueness of the identifiers and hashes written by the transform job."""
    return audits.audit_identifiers(_run_through_transform(spark, data_dir))


def gate_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose cleaned row counts differ between the full run and the standalone cleaning job."""
    screened_sales = screen_sales(
        _load_combined(spark, data_dir), load_policy(spark, data_dir)
    )
    full_result, standalone_result = run_concurrently(
        screened_sales.text_first, screened_sales.text_last
    )
    return compare_gate_orders(full_result.cleaned, standalone_result.cleaned)


def identifier_dedup_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many cleaned sales identifier deduplication drops and how much it raises the published mean price."""
    return compute_publication_bias(
        deduplicate_by_identifier(clean_extracts(spark, data_dir).cleaned)
    )


def clean_extracts(spark: SparkSession, data_dir: str) -> CleaningResult:
    """Apply the full run's four cleaning gates directly to the extract tables."""
    return clean_text_first(
        _load_combined(spark, data_dir), load_policy(spark, data_dir)
    )


def _create_output_folder(spark: SparkSession) -> OutputFolder:
    return OutputFolder(spark, new_unique_path(spark, "run"))


def _prepare_run(
    spark: SparkSession, data_dir: str
) -> tuple[OutputFolder, list[CsvSource]]:
    return _create_output_folder(spark), export_extracts(
        spark, data_dir, new_unique_path(spark, "raw"), compressed=True
    )


def _load_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    combined_df, _ = combine_extracts(load_extracts(spark, data_dir))
    return combined_df


def _run_through_ingest(spark: SparkSession, data_dir: str) -> OutputFolder:
    folder, sources = _prepare_run(spark, data_dir)
    run_ingest(spark, sources, folder.root, compressed=True)
    return folder


def _run_through_cleaning(
    spark: SparkSession, data_dir: str, with_profile: bool = False
) -> OutputFolder:
    """Run the ingest job directly on the extract tables, then the cleaning job, and return the output folder."""
    folder = _create_output_folder(spark)
    _, policy = run_concurrently(
        lambda: run_ingest(
            spark, load_extracts(spark, data_dir), folder.root, compressed=True
        ),
        lambda: load_policy(spark, data_dir),
    )
    run_cleaning(
        spark,
        folder.path(layers.COMBINED),
        folder.root,
        policy,
        with_profile=with_profile,
        compressed=True,
    )
    return folder


def _run_through_transform(spark: SparkSession, data_dir: str) -> OutputFolder:
    folder = _run_through_cleaning(spark, data_dir)
    run_transform(spark, folder.path(layers.CLEANED), folder.root, compressed=True)
    return folder
