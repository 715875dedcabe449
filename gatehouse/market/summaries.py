"""Price summaries over the output of :func:`~gatehouse.market.selection.filter_plausible_sales`.

Grouping keys are bounded by the code lists and the period, so the output row count does not grow with the input.
"""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.lease import remaining_lease_days, whole_years
from gatehouse.functions.months import month_number
from gatehouse.operators.columns import normalize_text
from gatehouse.operators.duplicates import price_desc_order, winning_records
from gatehouse.operators.lookup import attach
from gatehouse.operators.quantiles import compute_exact_quantiles
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.runtime.scratch import stage
from gatehouse.schema import AREA, BUSINESS_KEY, LEASE_YEAR, PRICE

DIMENSIONS = ("sale_year", "town", "flat_type")
LEASE_BAND_YEARS = 10


def build_price_cube(sales: DataFrame) -> DataFrame:
    """Build a cube of sale count, mean price, exact median and price per square metre by year, town and flat type.

    A null dimension marks a subtotal over all its values. Subtotals are computed from pre-aggregated counts per price.
    """
    price_counts = stage(
        sales.groupBy(*DIMENSIONS, PRICE).agg(
            F.count("*").alias("sales"), F.sum(AREA).alias("area")
        )
    )
    grouping_sets = [
        F.struct(
            *(
                F.when(F.lit(is_grouped), F.col(name)).alias(name)
                for name, is_grouped in zip(DIMENSIONS, mask)
            )
        )
        for mask in product([True, False], repeat=len(DIMENSIONS))
    ]
    cube = price_counts.select(
        F.inline(F.array(*grouping_sets)), PRICE, "sales", "area"
    )
    total_price = F.sum(F.col(PRICE) * F.col("sales"))
    totals = cube.groupBy(*DIMENSIONS).agg(
        F.sum("sales").alias("sale_count"),
        (total_price / F.sum("sales")).alias("mean_price"),
        (total_price / F.sum("area")).alias("price_per_sqm"),
    )
    medians = compute_exact_quantiles(
        cube, DIMENSIONS, PRICE, {"median_price": 0.5}, weight="sales"
    )
    return attach(totals, medians, DIMENSIONS).select(
        *DIMENSIONS, "sale_count", "mean_price", "median_price", "price_per_sqm"
    )


def compute_town_trend(sales: DataFrame) -> DataFrame:
    """Compute the median unit price, its year-over-year ratio and the trailing three-month mean per town and month."""
    keys = ["town", "month"]
    monthly = sales.withColumn("month", F.trunc("month", "month"))
    totals = monthly.groupBy(*keys).agg(
        F.count("*").alias("sale_count"), F.sum("unit_price").alias("unit_total")
    )
    medians = compute_exact_quantiles(
        monthly, keys, "unit_price", {"median_unit_price": 0.5}
    )

    town_window = Window.partitionBy("town").orderBy(month_number("month"))
    trailing_window = town_window.rangeBetween(-2, 0)
    prior_year_window = town_window.rangeBetween(-12, -12)
    return attach(totals, medians, keys).select(
        *keys,
        "sale_count",
        "median_unit_price",
        (
            F.sum("unit_total").over(trailing_window)
            / F.sum("sale_count").over(trailing_window)
        ).alias("trailing_unit_price"),
        (
            F.col("median_unit_price")
            / F.max("median_unit_price").over(prior_year_window)
        ).alias("year_ratio"),
    )


def compute_lease_decay(sales: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the mean unit price per flat type and ten-year band of remaining lease.

    Also reports the mean unit price relative to sales with the same town, flat type and year.
    """
    remaining_years = whole_years(
        remaining_lease_days("month", F.col(LEASE_YEAR) + policy.lease_years)
    )
    band_totals = sales.groupBy(
        *DIMENSIONS,
        (remaining_years - remaining_years % LEASE_BAND_YEARS).alias("lease_band"),
    ).agg(F.count("*").alias("sales"), F.sum("unit_price").alias("unit_total"))
    peer_window = Window.partitionBy(*DIMENSIONS)
    peer_mean = F.sum("unit_total").over(peer_window) / F.sum("sales").over(peer_window)
    return (
        band_totals.withColumn("relative_total", F.col("unit_total") / peer_mean)
        .groupBy("flat_type", "lease_band")
        .agg(
            F.sum("sales").alias("sale_count"),
            (F.sum("unit_total") / F.sum("sales")).alias("mean_unit_price"),
            (F.sum("relative_total") / F.sum("sales")).alias("mean_relative_price"),
        )
    )


def get_top_sales_by_price(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-priced distinct sales per town and flat type.

    Duplicates never span months, so the ``top_n``-th highest monthly maximum is a lower bound on the top
    ``top_n`` prices. Only the few records at or above that threshold are shuffled for deduplication.
    """
    keys = ["town", "flat_type"]
    group_window = Window.partitionBy(*keys)
    thresholds = (
        sales.groupBy(*keys, "month")
        .agg(F.max(PRICE).alias("bar"))
        .withColumn("place", F.row_number().over(group_window.orderBy(F.desc("bar"))))
        .filter(F.col("place") == top_n)
        .select(*keys, "bar")
    )
    candidates = attach(sales, thresholds, keys).filter(
        F.col("bar").isNull() | (F.col(PRICE) >= F.col("bar"))
    )
    return (
        winning_records(normalize_text(candidates), BUSINESS_KEY)
        .withColumn(
            "place",
            F.row_number().over(group_window.orderBy(*price_desc_order(["record_id"]))),
        )
        .filter(F.col("place") <= top_n)
        .select(*keys, "place", "record_id", "month", PRICE)
    )
