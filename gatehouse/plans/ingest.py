"""Ingestion job: union extracts with differing schemas into one combined layer for the configured period."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.months import parse_month
from gatehouse.functions.rules import in_period
from gatehouse.plans.report import IngestMetrics, JobReport
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.runtime.actions import run_concurrently
from gatehouse.sources.extracts import (
    SOURCE,
    START_MONTH,
    CsvSource,
    Extract,
    is_before_start_month,
    union_extracts,
)
from gatehouse.sources.layers import COMBINED, OutputFolder

log = logging.getLogger(__name__)


def run_ingest(
    spark: SparkSession,
    sources: Sequence[CsvSource | Extract],
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    compressed: bool = False,
) -> JobReport:
    """Combine the sources and overwrite the combined layer in ``output_dir``, as gzipped CSV if ``compressed``.

    A malformed month or an over-long record fails the job before the layer is modified, preserving existing data.
    """
    combined_df, get_metrics = combine_extracts(load_sources(spark, sources), policy)
    output_counts = OutputFolder(spark, output_dir, compressed).write(
        {COMBINED: combined_df}
    )
    report = JobReport(output_counts[COMBINED], output_counts, get_metrics())
    log.info("ingest ended\n%s", report)
    return report


def load_sources(
    spark: SparkSession, sources: Sequence[CsvSource | Extract]
) -> list[Extract]:
    """Load each CSV source using its own header. ``Extract`` instances are returned unchanged."""
    if not sources:
        raise ValueError("there is no source to ingest")

    def load(source: CsvSource | Extract) -> Extract:
        return source if isinstance(source, Extract) else source.load(spark)

    return run_concurrently(*(partial(load, source) for source in sources))


def combine_extracts(
    extracts: Sequence[Extract], policy: Policy = DEFAULT_POLICY
) -> tuple[DataFrame, Callable[[], IngestMetrics]]:
    """Union the extracts, keeping sales within the configured period and on or after their source's start month.

    Other rows, including those with a null month, are dropped rather than quarantined. All columns except month
    remain strings. Metrics are observed during the first write, so only call the returned function after that.
    """
    parsed_df = union_extracts(extracts).withColumn("month", parse_month("month"))
    is_before_start = is_before_start_month(F.col("month"))
    is_in_scope = in_period(policy) & ~is_before_start
    source_names = [extract.name for extract in extracts]

    observation = Observation()
    observed_df = parsed_df.observe(
        observation,
        F.count_if(is_in_scope).alias("row_count"),
        F.min(F.when(is_in_scope, F.col("month"))).cast("string").alias("first_month"),
        F.max(F.when(is_in_scope, F.col("month"))).cast("string").alias("last_month"),
        *(
            F.count_if(is_before_start & (F.col(SOURCE) == name)).alias(f"cut_off_{i}")
            for i, name in enumerate(source_names)
        ),
    )
    combined_df = observed_df.filter(is_in_scope).drop(SOURCE, START_MONTH)

    def get_metrics() -> IngestMetrics:
        metrics = observation.get
        first_month, last_month = (
            metrics[key] and date.fromisoformat(metrics[key])
            for key in ("first_month", "last_month")
        )
        dropped_counts = {
            name: metrics[f"cut_off_{i}"] for i, name in enumerate(source_names)
        }
        return IngestMetrics(
            metrics["row_count"],
            len(combined_df.columns),
            first_month,
            last_month,
            dropped_counts,
        )

    return combined_df, get_metrics
