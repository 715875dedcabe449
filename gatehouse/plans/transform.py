"""Transform job: deduplicate the cleaned layer by identifier and sort it for publication."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators.duplicates import reject_duplicate_identifiers
from gatehouse.operators.identifiers import (
    replace_identifier_with_hash,
    with_identifier,
)
from gatehouse.operators.ordering import (
    PUBLICATION_ORDER,
    ascending,
    sort_and_checkpoint,
)
from gatehouse.operators.verdict import Verdict
from gatehouse.plans.report import JobReport
from gatehouse.runtime.scratch import scratch_scope, stage_and_measure
from gatehouse.schema import IDENTIFIER
from gatehouse.sources import layers

log = logging.getLogger(__name__)


def deduplicate_by_identifier(sales: DataFrame) -> Verdict:
    """Assign identifiers and return a staged verdict that passes the highest-priced sale for each."""
    return reject_duplicate_identifiers(with_identifier(sales)).staged()


def sort_for_publication(sales: DataFrame) -> DataFrame:
    """Sort sales by month, town and block. Expects unique identifiers."""
    return sort_and_checkpoint(sales, ascending([*PUBLICATION_ORDER, IDENTIFIER]))


def run_transform(
    spark: SparkSession,
    cleaned_path: str,
    output_path: str,
    *,
    compressed: bool = False
) -> JobReport:
    """Read a cleaned layer and write three datasets to ``output_path``.

    The transformed layer has the plaintext identifier, the hashed layer only its hash, and the quarantine
    the duplicates rejected in favour of a higher price. If ``compressed``, they are written as gzipped CSV.
    """
    run = layers.Run.after(layers.Run.that_wrote(spark, cleaned_path))
    with scratch_scope(spark):
        cleaned = stage_and_measure(layers.read_layer(spark, cleaned_path))
        verdict = deduplicate_by_identifier(cleaned.rows)
        published = sort_for_publication(verdict.passed)
        written = layers.OutputFolder(spark, output_path, compressed).write(
            {
                layers.FAILED_TRANSFORM_DUPLICATES: verdict.rejected,
                layers.TRANSFORMED: published,
                layers.HASHED: replace_identifier_with_hash(published),
            },
            run,
        )
    report = JobReport(cleaned.row_count, written)
    log.info("transform ended\n%s", report)
    return report
