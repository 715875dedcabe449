"""The full pipeline: from raw extracts through five quality gates to the hashed layer."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators.columns import union_tables, with_column_last
from gatehouse.operators.identifiers import replace_identifier_with_hash
from gatehouse.operators.verdict import Verdict
from gatehouse.plans.cleaning import (
    CleaningResult,
    ScreenedSales,
    profile_combined,
    screen_sales,
    write_cleaning,
)
from gatehouse.plans.ingest import combine_extracts, load_sources
from gatehouse.plans.report import JobReport
from gatehouse.plans.transform import sort_for_publication, deduplicate_by_identifier
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.runtime.actions import run_concurrently
from gatehouse.runtime.scratch import scratch_scope
from gatehouse.schema import FAIL_REASON
from gatehouse.sources import layers
from gatehouse.sources.extracts import CsvSource

log = logging.getLogger(__name__)


def run_full(
    spark: SparkSession,
    sources: Sequence[CsvSource],
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    stop_after_cleaning: bool = False,
    compressed: bool = False,
) -> JobReport:
    """Ingest, profile and clean the sources, then assign and hash identifiers.

    Writes four layers and six quarantine datasets to ``output_dir``. Every combined row ends up either in the hashed
    layer or in exactly one gate's quarantine. A run reads nothing from ``output_dir`` and fully overwrites each
    dataset, so it is safe to rerun after any interruption. Until then, audits can detect stale datasets from their
    run metadata.

    Args:
        stop_after_cleaning: Stop once the cleaned layer is written, so that it can be reviewed before publishing.
        compressed: Gzip the CSV files. Most sales are written four times, so these dominate write volume at scale.
    """
    folder = layers.OutputFolder(spark, output_dir, compressed)
    ingest_run = layers.Run.after()
    cleaning_run = layers.Run.after(ingest_run)

    def clean_and_publish(screened: ScreenedSales) -> dict[str, int]:
        cleaning_result = screened.text_first()
        write_cleaning_outputs = partial(
            write_cleaning, cleaning_result, folder, cleaning_run
        )
        if stop_after_cleaning:
            return write_cleaning_outputs()
        # The last gate runs while the cleaned layer is written, but nothing is published until that write completes.
        cleaning_counts, downstream_datasets = run_concurrently(
            write_cleaning_outputs, lambda: _build_downstream_datasets(cleaning_result)
        )
        return cleaning_counts | folder.write(
            downstream_datasets, layers.Run.after(cleaning_run)
        )

    with scratch_scope(spark):
        combined_df, get_metrics = combine_extracts(
            load_sources(spark, sources), policy
        )
        screened = screen_sales(combined_df, policy)
        ingest_counts, profile_rows, downstream_counts = run_concurrently(
            lambda: folder.write({layers.COMBINED: screened.combined}, ingest_run),
            lambda: profile_combined(screened.combined),
            lambda: clean_and_publish(screened),
        )
    report = JobReport(
        ingest_counts[layers.COMBINED],
        ingest_counts | downstream_counts,
        get_metrics(),
        profile_rows,
    )
    log.info("full run ended\n%s", report)
    return report


def union_rejects(
    cleaning_result: CleaningResult, identifier_result: Verdict
) -> DataFrame:
    """Union and deduplicate the rejects of all five gates, filling missing columns with nulls.

    Failure reasons differ between gates, so duplicates only occur within a gate. Rows are unique after
    deduplication, so the rejects of the last two gates, which are the large majority, need no shuffle.
    """
    rejects = [
        df if name == layers.FAILED_ANOMALIES else df.distinct()
        for name, df in cleaning_result.rejects.items()
    ]
    return with_column_last(
        union_tables([*rejects, identifier_result.rejected]), FAIL_REASON
    )


def _build_downstream_datasets(cleaning_result: CleaningResult) -> dict[str, DataFrame]:
    """Build the datasets downstream of the cleaned layer."""
    identifier_result = deduplicate_by_identifier(cleaning_result.cleaned)
    hashed_df = replace_identifier_with_hash(
        sort_for_publication(identifier_result.passed)
    )
    return {
        layers.FAILED_TRANSFORM_DUPLICATES: identifier_result.rejected,
        layers.TRANSFORMED: hashed_df,
        layers.HASHED: hashed_df,
        layers.FAILED_RECORDS: union_rejects(cleaning_result, identifier_result),
    }
