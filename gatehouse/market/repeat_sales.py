"""Measure price changes from repeat sales of matching flats."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.months import month_number, month_from_number
from gatehouse.functions.rules import in_period
from gatehouse.operators.columns import normalize_text
from gatehouse.operators.duplicates import winning_records
from gatehouse.operators.skew import hash_key
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.runtime.actions import create_small_dataframe
from gatehouse.schema import AREA, BUILDING_KEY, PRICE

# Records have no unit identifier, so flats that match on all of these columns are treated as the same flat.
FLAT_KEY = (*BUILDING_KEY, "flat_type", "storey_range", AREA)


def pair_repeat_sales(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Pair each sale with the same flat's previous sale, returning the months elapsed and the price ratio.

    Records are first deduplicated to one row per flat and month, keeping the highest price.
    """
    sales = winning_records(
        _prepare_flat_records(records, policy), [*FLAT_KEY, "month_number"]
    )
    flat_window = Window.partitionBy(hash_key(FLAT_KEY), *FLAT_KEY).orderBy(
        "month_number"
    )
    return sales.select(
        "record_id",
        F.lag("record_id").over(flat_window).alias("previous_record_id"),
        (F.col("month_number") - F.lag("month_number").over(flat_window)).alias(
            "months_apart"
        ),
        (F.col(PRICE) / F.lag(PRICE).over(flat_window)).alias("price_ratio"),
    ).filter(F.col("previous_record_id").isNotNull())


def compute_price_index(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute a monthly price index (first month = 100) by regressing log price on flat and month fixed effects.

    Demeaning within each flat removes the flat effects, leaving one normal equation per month. Spark aggregates
    the coefficients in a single pass, so the least-squares fit is exact and needs no iteration. The index is
    null for months not connected to the first month through a chain of shared flats.
    """
    equations = _build_normal_equations(records, policy).collect()
    equations.sort(key=lambda equation: equation.month_number)
    months = [equation.month_number for equation in equations]
    observations = [equation.observations for equation in equations]
    overlap = np.array([equation.overlap for equation in equations]).reshape(
        len(months), policy.month_count
    )[:, months]
    effects = _solve_month_effects(
        np.diag(observations) - overlap,
        np.array([equation.excess for equation in equations]),
    )

    index_values = [
        None if np.isnan(effect) else 100 * np.exp(effect) for effect in effects
    ]
    schema = "month int, observations long, price_index double"
    index_df = create_small_dataframe(
        records.sparkSession, zip(months, observations, index_values), schema
    )
    return index_df.withColumn("month", month_from_number("month", policy.first_day))


def _prepare_flat_records(records: DataFrame, policy: Policy) -> DataFrame:
    valid_records = records.filter(
        in_period(policy) & (F.col(PRICE) > policy.price_floor)
    ).dropna(subset=list(FLAT_KEY))
    return normalize_text(valid_records).withColumn(
        "month_number", month_number("month", policy.first_day)
    )


def _build_normal_equations(records: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate each month's ``observations`` count, ``excess`` (sum of demeaned log prices) and ``overlap``.

    The overlap between two months counts the flats sold in both, each weighted by 1 / its number of sale months.
    """
    flats = (
        _prepare_flat_records(records, policy)
        .groupBy(*FLAT_KEY, "month_number")
        .agg(F.log(F.max(PRICE)).alias("log_price"))
        .groupBy(*FLAT_KEY)
        .agg(
            F.collect_list(F.struct("month_number", "log_price")).alias("sales"),
            F.avg("log_price").alias("mean"),
        )
        .filter(F.size("sales") > 1)
    )
    observations = flats.select(
        "mean", F.col("sales.month_number").alias("months"), F.inline("sales")
    )
    overlap = [
        F.sum(
            F.when(
                F.array_contains("months", other_month), 1 / F.size("months")
            ).otherwise(0)
        )
        for other_month in range(policy.month_count)
    ]
    return observations.groupBy("month_number").agg(
        F.count("*").alias("observations"),
        F.sum(F.col("log_price") - F.col("mean")).alias("excess"),
        F.array(*overlap).alias("overlap"),
    )


def _solve_month_effects(coefficients: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve the normal equations with the first month's effect fixed at 0. Months not connected to it get NaN."""
    connected = np.arange(len(rhs)) == 0
    for _ in range(len(rhs)):
        connected |= (coefficients[connected] != 0).any(axis=0)
    effects = np.where(connected, 0.0, np.nan)
    free_indices = np.flatnonzero(connected)[1:]
    effects[free_indices] = np.linalg.solve(
        coefficients[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    return effects
