"""Audits of the raw source extracts, before ingestion drops or replaces any data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.lease import remaining_lease_days, whole_years
from gatehouse.functions.months import is_malformed_month, try_parse_month
from gatehouse.functions.numbers import parse_number
from gatehouse.functions.rules import in_period
from gatehouse.functions.text import trim_whitespace
from gatehouse.operators.columns import coerce_numbers, normalize_text, union_tables
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.schema import (
    BUSINESS_KEY,
    LEASE_YEAR,
    NUMERIC_COLUMNS,
    PRICE,
    SALE_COLUMNS,
)
from gatehouse.sources.extracts import (
    SOURCE,
    Extract,
    is_before_start_month,
    union_extracts,
)


def audit_dropped_rows(
    extracts: Sequence[Extract], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """For each extract, count the rows ingestion drops without quarantining, by reason, and report the month range kept.

    Each row is counted once, in the first matching category: missing, malformed, cut off, out of period or kept.
    """
    is_before_start = is_before_start_month(F.col("month"))
    is_retained = in_period(policy) & ~is_before_start

    def audit_extract(extract: Extract) -> DataFrame:
        parsed = union_extracts([extract]).withColumns(
            {"month_text": F.col("month"), "month": try_parse_month("month")}
        )
        return parsed.agg(
            F.lit(extract.name).alias("source"),
            F.count("*").alias("rows_read"),
            F.count_if(F.col("month_text").isNull()).alias("missing_month"),
            F.count_if(is_malformed_month("month_text")).alias("malformed_month"),
            F.count_if(is_before_start).alias("cut_off"),
            F.count_if(
                F.col("month").isNotNull() & ~is_before_start & ~is_retained
            ).alias("out_of_period"),
            F.count_if(is_retained).alias("kept"),
            F.min(F.when(is_retained, F.col("month"))).alias("first_month"),
            F.max(F.when(is_retained, F.col("month"))).alias("last_month"),
        )

    return union_tables([audit_extract(extract) for extract in extracts])


def find_overlapping_sales(extracts: Sequence[Extract]) -> DataFrame:
    """Return normalised business keys that appear in multiple extracts, with their sources and price range."""
    source_names = sorted(extract.name for extract in extracts)
    source_flags = {
        name: f"in_source_{index}" for index, name in enumerate(source_names)
    }
    sales = (
        union_extracts(extracts)
        .select(
            *SALE_COLUMNS,
            *(
                (F.col(SOURCE) == name).alias(flag)
                for name, flag in source_flags.items()
            ),
        )
        .withColumn("month", try_parse_month("month"))
        .filter(F.col("month").isNotNull())
    )
    sources = F.array(
        *(F.when(F.bool_or(flag), name) for name, flag in source_flags.items())
    )
    return (
        normalize_text(coerce_numbers(sales, NUMERIC_COLUMNS))
        .groupBy(*BUSINESS_KEY)
        .agg(
            sources.alias("sources"),
            F.count("*").alias("row_count"),
            F.min(PRICE).alias("lowest_price"),
            F.max(PRICE).alias("highest_price"),
        )
        .filter(F.col("row_count") > 1)
        .withColumn("sources", F.array_compact("sources"))
        .filter(F.size("sources") > 1)
    )


def compare_stated_leases(
    extracts: Sequence[Extract], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count rows by extract and ``gap_years``, the stated remaining lease minus the recomputed one."""
    stated_years = F.regexp_substr(
        trim_whitespace("remaining_lease"), F.lit(r"\A[0-9]{1,4}(?![0-9])")
    ).cast("int")
    leases = union_extracts(extracts).select(
        F.col(SOURCE).alias("source"),
        stated_years.alias("stated"),
        try_parse_month("month").alias("month"),
        (parse_number(LEASE_YEAR) + policy.lease_years).alias("end_year"),
    )
    gap_years = F.col("stated") - whole_years(remaining_lease_days("month", "end_year"))
    return leases.groupBy("source", gap_years.alias("gap_years")).agg(
        F.count("*").alias("row_count")
    )
