"""Detection of scale errors: values with the wrong unit or a misplaced decimal point.

The gates can only reject these sales. Most are correctable, because dividing by one of a few known factors gives
the value expected for the sale's peer group (flat type and town). All comparisons are made in
log space, where a scale error is an additive offset.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.anomalies import PEER_GROUP
from gatehouse.operators.columns import (
    with_columns_evaluated_once,
    normalize_text,
    unpivot,
)
from gatehouse.operators.lookup import attach
from gatehouse.operators.quantiles import compute_exact_quantiles
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.schema import AREA, PRICE, SQUARE_FEET_PER_METRE

# Known scale errors per field, as the ratio of the stated value to the correct value.
SCALE_ERROR_FACTORS = {
    AREA: (SQUARE_FEET_PER_METRE,),
    PRICE: (0.001, 0.01, 0.1, 10.0, 100.0, 1000.0),
}

# The tolerance between a corrected and an expected value is this multiple of the distance from the peer median to
# the nearer quartile (2.7 standard deviations in total), with a minimum of about 10%.
IQR_MULTIPLIER = 4
MIN_TOLERANCE = 0.1
# At or above this tolerance, a peer group is too dispersed to distinguish adjacent powers of ten.
AMBIGUOUS_TOLERANCE = math.log(10) / 2

# An area that differs from the peer median by more than this factor is not used to estimate the price.
PLAUSIBLE_AREA_FACTOR = 2
# A price within this margin of the price floor is treated as a placeholder rather than a scale error.
PLACEHOLDER_MARGIN = 1


def propose_rescaling(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the stated, proposed and expected value and ``peer_count`` per record and field with a likely scale error.

    The expected area is the peer median, and the expected price is the sale's own area times the peer median price
    per square metre. There is no minimum group size.
    """
    is_usable_price = (F.col(PRICE) > 0) & (
        F.abs(F.col(PRICE) - policy.price_floor) > PLACEHOLDER_MARGIN
    )
    sales = normalize_text(
        records.dropna(subset=list(PEER_GROUP)).select(
            "record_id", *PEER_GROUP, AREA, PRICE
        )
    )
    sales = sales.withColumn(PRICE, F.when(is_usable_price, F.col(PRICE)))
    enriched = attach(sales, _compute_peer_stats(sales), PEER_GROUP, "inner")

    median_log_area = F.col("area.median")
    enriched = with_columns_evaluated_once(
        enriched,
        meant_area=_rescale_value(AREA, median_log_area, F.col("area.tolerance")),
    )
    plausible_log_area = F.when(
        F.abs(F.log(AREA) - median_log_area) <= math.log(PLAUSIBLE_AREA_FACTOR),
        F.log(AREA),
    )
    log_area = F.coalesce(F.log("meant_area"), plausible_log_area, median_log_area)
    enriched = with_columns_evaluated_once(
        enriched, due=F.col("unit.median") + log_area
    )

    def build_proposal(field: str, proposed: Column, log_expected: Column) -> Column:
        values = {
            "stated_value": F.col(field),
            "proposed_value": proposed,
            "expected_value": F.exp(log_expected),
        }
        return F.struct(
            F.lit(field).alias("field_name"),
            *(value.alias(name) for name, value in values.items())
        )

    area_proposal = build_proposal(AREA, F.col("meant_area"), median_log_area)
    price_proposal = build_proposal(
        PRICE,
        _rescale_value(PRICE, F.col("due"), F.col("unit.tolerance")),
        F.col("due"),
    )
    return enriched.select(
        "record_id", F.inline(F.array(area_proposal, price_proposal)), "peer_count"
    ).dropna(subset="proposed_value")


def _compute_peer_stats(sales: DataFrame) -> DataFrame:
    """Compute each group's ``peer_count``, and the ``median`` and ``tolerance`` of log ``area`` and log ``unit`` price."""
    measures = {"area": F.log(AREA), "unit": F.log(PRICE) - F.log(AREA)}
    values = unpivot(sales, measures, "measure", "value", PEER_GROUP)
    quartiles = compute_exact_quantiles(
        values,
        [*PEER_GROUP, "measure"],
        "value",
        {"low": 0.25, "median": 0.5, "high": 0.75},
    )
    quartile_distance = F.least(
        F.col("median") - F.col("low"), F.col("high") - F.col("median")
    )
    stats = F.struct(
        "median",
        F.greatest(quartile_distance * IQR_MULTIPLIER, F.lit(MIN_TOLERANCE)).alias(
            "tolerance"
        ),
    )
    stats_by_measure = [
        F.max(F.when(F.col("measure") == name, stats)).alias(name) for name in measures
    ]
    counts = sales.groupBy(*PEER_GROUP).agg(F.count("*").alias("peer_count"))
    return (
        quartiles.groupBy(*PEER_GROUP)
        .agg(*stats_by_measure)
        .join(counts, list(PEER_GROUP))
    )


def _rescale_value(field: str, log_expected: Column, tolerance: Column) -> Column:
    """Divide the stated value by the factor that brings it within tolerance; null if there is no unambiguous match."""
    residual = F.log(field) - log_expected
    candidates = [
        F.when(F.abs(residual - math.log(factor)) <= tolerance, F.col(field) / factor)
        for factor in SCALE_ERROR_FACTORS[field]
    ]
    return F.when(tolerance < AMBIGUOUS_TOLERANCE, F.coalesce(*candidates))
