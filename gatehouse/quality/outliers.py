"""Cross-checks for the anomaly gate, whose single-pass mean and standard deviation are distorted by extreme outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.numbers import exceeds_threshold, add_tie_tolerance, z_score
from gatehouse.operators.anomalies import PEER_GROUP, with_price_zscore
from gatehouse.operators.columns import normalize_text, union_tables, unpivot
from gatehouse.operators.lookup import Lookup, attach
from gatehouse.operators.quantiles import compute_exact_quantiles
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.runtime.actions import create_small_dataframe
from gatehouse.runtime.scratch import stage
from gatehouse.schema import PRICE

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_SCALE = 1.4826
SWEEP_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0)


def find_robust_outliers(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return price outliers based on each peer group's exact median and median absolute deviation (MAD)."""
    priced_sales = _filter_priced_sales(records, policy)
    price_counts = _count_prices(priced_sales)
    medians = Lookup(
        compute_exact_quantiles(
            price_counts, PEER_GROUP, PRICE, {"median_price": 0.5}, "count"
        ),
        PEER_GROUP,
    )
    deviations = medians.attach(price_counts).withColumn(
        "distance", F.abs(F.col(PRICE) - F.col("median_price"))
    )
    peer_stats = compute_exact_quantiles(
        deviations, [*PEER_GROUP, "median_price"], "distance", {"mad": 0.5}, "count"
    )
    return (
        attach(priced_sales, peer_stats, PEER_GROUP, "inner")
        .withColumn(
            "robust_z", z_score(PRICE, "median_price", MAD_SCALE * F.col("mad"))
        )
        .filter(exceeds_threshold(F.abs("robust_z"), policy.max_deviations))
        .drop(*PEER_GROUP)
    )


def sweep_thresholds(
    sales: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Count low and high price outliers at each z-score threshold, using overall, yearly and monthly peer groups."""
    periods = {
        "type_town": F.lit(policy.first_day),
        "type_town_year": F.trunc("month", "year"),
        "type_town_month": F.trunc("month", "month"),
    }
    priced_sales = _filter_priced_sales(
        sales.filter(F.col("month").isNotNull()), policy, keep="month"
    )
    unpivoted = unpivot(
        priced_sales, periods, "grouping_name", "period", [*PEER_GROUP, PRICE]
    )
    scored = with_price_zscore(unpivoted, ["grouping_name", "period", *PEER_GROUP])
    # Placeholder rows keep every grouping in the report when there are no sales. Their null price is never counted.
    placeholders = create_small_dataframe(
        sales.sparkSession, ([name] for name in periods), "grouping_name string"
    )
    score = F.col("price_zscore")

    def count_outliers(threshold: float) -> Column:
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.count(PRICE).alias("records"),
            F.count_if(exceeds_threshold(-score, threshold)).alias("too_low"),
            F.count_if(exceeds_threshold(score, threshold)).alias("too_high"),
            (F.count(PRICE) - F.count(score)).alias("untested"),
        )

    return (
        scored.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("grouping_name")
        .agg(F.array(*map(count_outliers, thresholds)).alias("outcomes"))
        .select("grouping_name", F.inline("outcomes"))
    )


def sigma_clip_prices(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sigma-clip prices until convergence; ``removed_in_round`` is null for retained records.

    A group's remaining prices always form an interval. Each iteration therefore only narrows the bounds of each
    unconverged group, using the counts of distinct prices, and the records are labelled once at the end.
    """
    priced_sales = _filter_priced_sales(records, policy)
    price_counts = _count_prices(priced_sales)
    active_bounds = Lookup(
        price_counts.groupBy(*PEER_GROUP).agg(*_price_range_aggregates()), PEER_GROUP
    )
    bounds_by_round = [active_bounds.table]
    while active_bounds.row_count:
        remaining = active_bounds.attach(price_counts, "inner").filter(
            F.col(PRICE).between(F.col("low"), F.col("high"))
        )
        active_bounds = Lookup(
            _narrow_price_bounds(remaining, policy.max_deviations), PEER_GROUP
        )
        bounds_by_round.append(active_bounds.table)

    bounds_history = (
        union_tables(
            [
                df.withColumn("number", F.lit(round_number))
                for round_number, df in enumerate(bounds_by_round)
            ]
        )
        .groupBy(*PEER_GROUP)
        .agg(F.collect_list(F.struct("number", "low", "high")).alias("cuts"))
    )
    exclusion_rounds = F.transform(
        "cuts",
        lambda bounds: F.when(
            ~F.col(PRICE).between(bounds.low, bounds.high), bounds.number
        ),
    )
    removed_in_round = F.array_min(exclusion_rounds).alias("removed_in_round")
    return attach(priced_sales, bounds_history, PEER_GROUP).select(
        "record_id", PRICE, removed_in_round
    )


def _filter_priced_sales(
    sales: DataFrame, policy: Policy, keep: str = "record_id"
) -> DataFrame:
    """Keep sales above the price floor with non-null peer group keys, and normalise those keys."""
    eligible = sales.filter(F.col(PRICE) > policy.price_floor).dropna(
        subset=list(PEER_GROUP)
    )
    return normalize_text(eligible.select(keep, PRICE, *PEER_GROUP))


def _count_prices(priced_sales: DataFrame) -> DataFrame:
    return stage(priced_sales.groupBy(*PEER_GROUP, PRICE).count())


def _price_range_aggregates() -> list[Column]:
    """Return aggregate expressions for the minimum and maximum price, and an approximate median used for centring."""
    return [
        F.min(PRICE).alias("low"),
        F.max(PRICE).alias("high"),
        F.percentile_approx(PRICE, 0.5, 100).alias("pivot"),
    ]


def _narrow_price_bounds(price_counts: DataFrame, max_deviations: float) -> DataFrame:
    """Return updated bounds for each group that has a price clipped in this iteration."""
    # Centre prices on the pivot before squaring to avoid catastrophic cancellation in the variance.
    offset = F.col(PRICE) - F.col("origin")
    weight = F.col("count")
    n = F.sum(weight)
    offset_sum = F.sum(weight * offset)
    variance = F.try_divide(
        F.sum(weight * offset * offset) - offset_sum * offset_sum / n, n - 1
    )
    peer_stats = (
        price_counts.withColumnRenamed("pivot", "origin")
        .groupBy(*PEER_GROUP, "origin")
        .agg(
            *_price_range_aggregates(),
            (F.col("origin") + offset_sum / n).alias("mean"),
            (F.sqrt(F.abs(variance)) * add_tie_tolerance(max_deviations)).alias(
                "reach"
            ),
        )
    )
    low = F.col("mean") - F.col("reach")
    high = F.col("mean") + F.col("reach")
    has_outliers = (
        (F.col("low") < F.col("high"))
        & ((F.col("low") < low) | (F.col("high") > high))
        & ~F.isnan(low)
    )
    return peer_stats.filter(has_outliers).select(
        *PEER_GROUP,
        F.greatest("low", low).alias("low"),
        F.least("high", high).alias("high"),
        "pivot",
    )
