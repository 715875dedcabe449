"""Data profiling and data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators.identifiers import (
    replace_identifier_with_hash,
    with_identifier,
)
from gatehouse.operators.profile import profile
from gatehouse.operators.row_gates import validate
from gatehouse.plans.cleaning import clean_text_first
from gatehouse.plans.transform import deduplicate_by_identifier
from gatehouse.quality import (
    consistency,
    estimates,
    extracts,
    identifiers,
    linkage,
    outliers,
    scales,
    validation,
)
from gatehouse.quality.gate_effects import (
    find_changed_outcomes,
    compare_publications,
    trace_records,
)
from gatehouse.queries.deliveries import received_early
from gatehouse.runtime.actions import run_concurrently
from gatehouse.runtime.scratch import new_unique_path
from gatehouse.schema import HASHED_IDENTIFIER, SALE_COLUMNS
from gatehouse.sources.tables import (
    load_extracts,
    load_plausible_sales,
    load_policy,
    load_records,
)


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact profiling statistics for the sale columns before any cleaning."""
    return profile(load_records(spark, data_dir).select(*SALE_COLUMNS))


def ingest_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that ingestion drops without quarantining them, by extract and cause."""
    return extracts.audit_dropped_rows(load_extracts(spark, data_dir))


def extract_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that appear in multiple extracts and check whether their prices match."""
    return extracts.find_overlapping_sales(load_extracts(spark, data_dir))


def reported_lease_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the remaining lease reported in the 2015 and 2017 extracts with the recomputed value."""
    return extracts.compare_stated_leases(
        load_extracts(spark, data_dir, ["extract_2015", "extract_2017"])
    )


def rule_failure_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure counts and rates for each row-level rule by received month."""
    return validation.build_rule_scorecard(
        load_records(spark, data_dir), load_policy(spark, data_dir)
    )


def invalid_value_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid towns, flat types and flat models with suggested corrections from the code lists."""
    return validation.suggest_corrections(
        load_records(spark, data_dir), load_policy(spark, data_dir)
    )


def reject_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of up to five validation rejects per fail reason."""
    verdict = validate(load_records(spark, data_dir), load_policy(spark, data_dir))
    return validation.sample_rejects(verdict.rejected, seed)


def block_lease_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose lease year is missing or differs from the most common value for their building."""
    return consistency.find_lease_conflicts(load_records(spark, data_dir))


def month_coverage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months with and without sales (gaps and islands) per town and flat type."""
    return consistency.find_coverage_intervals(
        load_records(spark, data_dir), load_policy(spark, data_dir)
    )


def yearly_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each text column between consecutive sale years."""
    return consistency.compute_distribution_drift(load_records(spark, data_dir))


def robust_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers using the median and median absolute deviation, so extreme errors cannot mask them."""
    return outliers.find_robust_outliers(load_records(spark, data_dir))


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales the anomaly gate would reject with alternative thresholds and finer-grained groups."""
    return outliers.sweep_thresholds(load_records(spark, data_dir))


def repeated_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-sigma clipping until convergence and report the iteration in which each outlier is removed."""
    return outliers.sigma_clip_prices(load_records(spark, data_dir))


def identifier_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers shared by multiple distinct sales."""
    return identifiers.find_identifier_collisions(
        with_identifier(load_records(spark, data_dir))
    )


def hash_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hashed identifiers can be brute-forced by anyone who knows the identifier format."""
    hashes = replace_identifier_with_hash(
        with_identifier(load_records(spark, data_dir))
    ).select(HASHED_IDENTIFIER)
    return identifiers.recover_identifiers(hashes, load_policy(spark, data_dir))


def gate_outcome_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records received before 2016 whose outcome changes when the gates are rerun with later records included."""
    return find_changed_outcomes(
        load_records(spark, data_dir), received_early(), load_policy(spark, data_dir)
    )


def record_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each record through the full pipeline's five gates to its final layer or quarantine."""
    cleaning_result = clean_text_first(
        load_records(spark, data_dir), load_policy(spark, data_dir)
    )
    return trace_records(
        cleaning_result.rejects, deduplicate_by_identifier(cleaning_result.cleaned)
    )


def published_hash_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the hashed layer of records received before 2016 against the full one to show what consumers must update."""
    records = load_records(spark, data_dir)
    policy = load_policy(spark, data_dir)

    def build_hashed_layer(sales: DataFrame) -> DataFrame:
        return replace_identifier_with_hash(
            deduplicate_by_identifier(clean_text_first(sales, policy).cleaned).passed
        )

    old_layer, new_layer = run_concurrently(
        lambda: build_hashed_layer(records.filter(received_early())),
        lambda: build_hashed_layer(records),
    )
    return compare_publications(old_layer, new_layer)


def scale_error_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for areas entered in square feet and prices with a misplaced decimal point."""
    return scales.propose_rescaling(load_records(spark, data_dir))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate records that are likely amended resubmissions of the same sale."""
    return linkage.cluster_near_duplicates(load_records(spark, data_dir))


def street_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each street name to its canonical spelling."""
    return linkage.cluster_street_spellings(load_records(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for each column, the business key and the full sale row."""
    return estimates.estimate_distinct(load_records(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of price per square metre, per town and overall."""
    sales = load_plausible_sales(spark, data_dir, load_policy(spark, data_dir))
    return estimates.estimate_quantiles(
        sales, "town", "unit_price", percents=(1, 25, 50, 75, 99)
    )


def mergeable_building_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per town and month, then merge them to estimate distinct buildings with sales in longer periods."""
    path = new_unique_path(spark, "building_sketches")
    estimates.sketch_buildings(
        load_records(spark, data_dir), load_policy(spark, data_dir)
    ).write.parquet(path)
    return estimates.estimate_buildings_per_period(spark.read.parquet(path))


def frequent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent streets (heavy hitters) with approximate sale counts."""
    return estimates.estimate_frequent_streets(load_records(spark, data_dir))
