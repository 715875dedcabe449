"""Cleaning job: four quality gates between the combined and cleaned layers, applied in one of two orders.

Row-level gates run while the combined sales are staged, and each gate's rejects are staged in a separate
partition, so writing a quarantine dataset never scans the rows that passed.
"""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.anomalies import reject_anomalous_prices
from gatehouse.operators.columns import coerce_numbers, with_column_last
from gatehouse.operators.duplicates import reject_duplicate_keys
from gatehouse.operators.profile import profile
from gatehouse.operators.row_gates import (
    clean,
    normalize_sales,
    validate,
    with_range_check,
    with_remaining_lease,
)
from gatehouse.operators.verdict import Verdict
from gatehouse.plans.report import JobReport
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.runtime.actions import run_concurrently
from gatehouse.runtime.scratch import scratch_scope, stage
from gatehouse.schema import (
    FAIL_REASON,
    LEASE_COLUMNS,
    LEASE_YEAR,
    NUMERIC_COLUMNS,
    PRICE,
)
from gatehouse.sources import layers

log = logging.getLogger(__name__)

_FINDING, _IN_RANGE = "__finding", "__in_range"
_INVALID = "invalid"
_OUT_OF_RANGE = "impossible"
_SOUND = "sound"


class CleaningResult(NamedTuple):
    """The sales that passed all four gates, and each gate's rejects keyed by dataset name, in gate order."""

    cleaned: DataFrame
    rejects: dict[str, DataFrame]


@dataclass(frozen=True)
class ScreenedSales:
    """Combined sales, staged by validation status: invalid, out of range or valid."""

    tagged: DataFrame
    policy: Policy

    @property
    def combined(self) -> DataFrame:
        """All input sales, unchanged."""
        return self.tagged.drop(_FINDING)

    def text_first(self) -> CleaningResult:
        """Apply the gates in full pipeline order: validation, text and range cleaning, duplicates, anomalies.

        Deduplication and price statistics use normalized text and only in-range prices and areas.
        """
        dedup_result = _deduplicate_with_lease(
            normalize_sales(self._found(_SOUND)), self.policy
        )
        anomaly_result = reject_anomalous_prices(dedup_result.passed, self.policy)
        rejects = {
            layers.FAILED_VALIDATION: validate(self._found(_INVALID), self.policy).rows,
            layers.FAILED_CLEANING: clean(self._found(_OUT_OF_RANGE), self.policy).rows,
            layers.FAILED_DUPLICATES: dedup_result.rejected,
            layers.FAILED_ANOMALIES: stage(anomaly_result.rejected),
        }
        return CleaningResult(anomaly_result.passed, rejects)

    def text_last(self) -> CleaningResult:
        """Apply the gates in standalone job order: validation, duplicates, anomalies, text and range cleaning.

        Sales that differ only in case or padding are not deduplicated, and the statistics include out-of-range prices.
        """
        dedup_result = _deduplicate_with_lease(
            coerce_numbers(self._found(_SOUND, _OUT_OF_RANGE), [PRICE]), self.policy
        )
        anomaly_result = reject_anomalous_prices(dedup_result.passed, self.policy)
        cleaning_result = clean(anomaly_result.passed, self.policy)
        rejects = {
            layers.FAILED_VALIDATION: validate(self._found(_INVALID), self.policy).rows,
            layers.FAILED_DUPLICATES: dedup_result.rejected,
            layers.FAILED_ANOMALIES: anomaly_result.rejected,
            layers.FAILED_ADDITIONAL_CLEANING: cleaning_result.rejected,
        }
        return CleaningResult(cleaning_result.passed, rejects)

    def _found(self, *statuses: str) -> DataFrame:
        return self.tagged.filter(F.col(_FINDING).isin(*statuses)).drop(_FINDING)


def screen_sales(
    combined_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> ScreenedSales:
    """Stage the combined sales, applying the validation and range rules in the same pass."""
    checked_df = with_range_check(validate(combined_df, policy).rows, _IN_RANGE, policy)
    status = (
        F.when(F.col(FAIL_REASON).isNotNull(), _INVALID)
        .when(F.col(_IN_RANGE), _SOUND)
        .otherwise(_OUT_OF_RANGE)
    )
    return ScreenedSales(
        stage(
            checked_df.withColumn(_FINDING, status).drop(FAIL_REASON, _IN_RANGE),
            section=_FINDING,
        ),
        policy,
    )


def clean_text_first(
    combined_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> CleaningResult:
    """See :meth:`ScreenedSales.text_first`."""
    return screen_sales(combined_df, policy).text_first()


def clean_text_last(
    combined_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> CleaningResult:
    """See :meth:`ScreenedSales.text_last`."""
    return screen_sales(combined_df, policy).text_last()


def write_cleaning(
    result: CleaningResult, folder: layers.OutputFolder, run: layers.Run | None = None
) -> dict[str, int]:
    """Overwrite the four quarantine datasets and the cleaned layer, and return their row counts."""
    return folder.write({**result.rejects, layers.CLEANED: result.cleaned}, run)


def run_cleaning(
    spark: SparkSession,
    combined_path: str,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    with_profile: bool = True,
    compressed: bool = False,
) -> JobReport:
    """Profile and clean a stored combined layer.

    Overwrites the cleaned layer and four quarantine datasets in ``output_dir``, as gzipped CSV if ``compressed``.
    """
    folder = layers.OutputFolder(spark, output_dir, compressed)
    run = layers.Run.after(layers.Run.that_wrote(spark, combined_path))
    with scratch_scope(spark):
        screened = screen_sales(
            layers.read_layer(spark, combined_path, numbers=False), policy
        )
        profile_rows, output_counts = run_concurrently(
            lambda: profile_combined(screened.combined) if with_profile else [],
            lambda: write_cleaning(screened.text_last(), folder, run),
        )
        rows_in = (
            profile_rows[0].row_count if profile_rows else screened.combined.count()
        )
    report = JobReport(rows_in, output_counts, profile=profile_rows)
    log.info("cleaning ended\n%s", report)
    return report


def profile_combined(combined_df: DataFrame) -> list[Row]:
    """Profile the combined layer. Its numeric columns are still strings, so they get string and numeric statistics."""
    return profile(combined_df, numbers_in_text=NUMERIC_COLUMNS).collect()


def _deduplicate_with_lease(sales: DataFrame, policy: Policy) -> Verdict:
    """Deduplicate sales and recompute their lease columns.

    The lease columns are derived from the month and lease year, so they do not affect deduplication.
    Adding them afterwards keeps them out of the shuffle.
    """
    verdict = reject_duplicate_keys(
        coerce_numbers(sales.drop(*LEASE_COLUMNS), [LEASE_YEAR])
    )
    with_lease_df = with_remaining_lease(verdict.rows, policy)
    return Verdict(with_column_last(with_lease_df, FAIL_REASON)).staged()
