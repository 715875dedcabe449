"""Market reports built from the resale records."""

from pyspark.sql import DataFrame, SparkSession

from gatehouse.market.comparables import value_by_comparables
from gatehouse.market.repeat_sales import pair_repeat_sales, compute_price_index
from gatehouse.market.summaries import (
    get_top_sales_by_price,
    compute_lease_decay,
    build_price_cube,
    compute_town_trend,
)
from gatehouse.sources.tables import load_plausible_sales, load_policy, load_records


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale counts and prices by year, town and flat type, including all subtotals."""
    return build_price_cube(_load_sales(spark, data_dir))


def town_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town's monthly price per square metre, with a moving average and year-over-year ratio."""
    return compute_town_trend(_load_sales(spark, data_dir))


def price_by_remaining_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure lease decay by aggregating prices per flat type and remaining-lease band."""
    return compute_lease_decay(_load_sales(spark, data_dir))


def top_priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced sales per town and flat type."""
    return get_top_sales_by_price(_load_sales(spark, data_dir))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sale's price from recent sales of comparable flats on the same street."""
    return value_by_comparables(_load_sales(spark, data_dir))


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sale with the previous sale of a matching flat in its block, with holding period and price ratio."""
    return pair_repeat_sales(load_records(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly repeat-sales price index, which controls for changes in the mix of flats sold."""
    return compute_price_index(load_records(spark, data_dir))


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_plausible_sales(spark, data_dir, load_policy(spark, data_dir))
