"""Queries that run each data-quality gate or supporting transformation in isolation."""

from pyspark.sql import DataFrame, SparkSession

from gatehouse.functions.months import format_year_month
from gatehouse.operators.anomalies import (
    compute_price_statistics,
    reject_anomalous_prices,
    with_price_zscore,
)
from gatehouse.operators.columns import nullify_missing_markers
from gatehouse.operators.duplicates import reject_duplicate_keys
from gatehouse.operators.identifiers import (
    compute_monthly_average_prices,
    with_identifier_hash,
    with_identifier,
)
from gatehouse.operators.row_gates import clean, validate, with_remaining_lease
from gatehouse.operators.verdict import Verdict
from gatehouse.plans.transform import deduplicate_by_identifier
from gatehouse.runtime.scratch import new_unique_path
from gatehouse.schema import (
    FAIL_REASON,
    HASHED_IDENTIFIER,
    IDENTIFIER,
    LEASE_COLUMNS,
    PRICE,
    SALE_COLUMNS,
)
from gatehouse.sources import layers
from gatehouse.sources.csv_files import write_csv
from gatehouse.sources.tables import load_policy, load_records, read_table


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with any validation rules they fail, and quarantine the rejects."""
    verdict = validate(load_records(spark, data_dir), load_policy(spark, data_dir))
    validated_columns = ("month", "town", "flat_type", "flat_model", "storey_range")
    return _write_quarantine(verdict, layers.FAILED_VALIDATION).select(
        "record_id", *validated_columns, FAIL_REASON
    )


def cleaning_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the 2012 extract, flag invalid prices and floor areas, and quarantine the rejects."""
    verdict = clean(
        nullify_missing_markers(read_table(spark, data_dir, "extract_2012"))
    )
    return _write_quarantine(verdict, layers.FAILED_CLEANING).select(
        *SALE_COLUMNS, FAIL_REASON
    )


def lease_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's lease end year and remaining lease at the time of sale."""
    return with_remaining_lease(load_records(spark, data_dir)).select(
        "record_id", *LEASE_COLUMNS
    )


def business_key_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and quarantine duplicates by business key, keeping the highest price. All records are returned."""
    verdict = reject_duplicate_keys(load_records(spark, data_dir)).staged()
    return _write_quarantine(verdict, layers.FAILED_DUPLICATES).select(
        "record_id", PRICE, FAIL_REASON
    )


def price_anomaly_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and quarantine implausibly low prices and peer-group outliers. All records are returned."""
    verdict = reject_anomalous_prices(load_records(spark, data_dir))
    return _write_quarantine(verdict, layers.FAILED_ANOMALIES).select(
        "record_id", PRICE, FAIL_REASON
    )


def group_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price mean and standard deviation per flat type and town, as used by the anomaly gate."""
    return compute_price_statistics(load_records(spark, data_dir))


def price_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price's z-score within its peer group, showing how close it is to the rejection threshold."""
    scored = with_price_zscore(load_records(spark, data_dir))
    return scored.select("record_id", PRICE, "price_mean", "price_std", "price_zscore")


def monthly_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per month, town and flat type, with the derived price code used in identifiers."""
    averages = compute_monthly_average_prices(load_records(spark, data_dir))
    return averages.withColumn("month", format_year_month("month")).withColumnRenamed(
        "month", "year_month"
    )


def resale_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's identifier and its hash."""
    return with_identifier_hash(with_identifier(load_records(spark, data_dir))).select(
        "record_id", IDENTIFIER, HASHED_IDENTIFIER
    )


def identifier_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and quarantine duplicates by identifier, keeping the highest price. All records are returned."""
    verdict = deduplicate_by_identifier(load_records(spark, data_dir))
    return _write_quarantine(verdict, layers.FAILED_TRANSFORM_DUPLICATES).select(
        "record_id", IDENTIFIER, PRICE, FAIL_REASON
    )


def _write_quarantine(verdict: Verdict, name: str) -> DataFrame:
    """Write the rejects to CSV with all their columns, and return both passed and rejected rows."""
    write_csv(verdict.rejected, new_unique_path(verdict.rows.sparkSession, name))
    return verdict.rows
