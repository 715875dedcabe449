"""Single-scan approximate profiling, for when exact profiles are too expensive.

Each task aggregates its rows into bounded-size sketches. These are merged in two
stages, so that no single task has to read a sketch from every partition of the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.months import format_year_month
from gatehouse.functions.rules import in_period, is_in_code_list
from gatehouse.functions.text import normalize_string
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.schema import BUSINESS_KEY, SALE_COLUMNS

MERGE_BUCKETS = 256

# 2**14 HyperLogLog registers: 8 KB and a standard error of 0.8%.
HLL_PRECISION = 14

# KLL sketches of this size have a rank error below 0.1%.
KLL_SIZE = 4096

# A frequent-items sketch of this capacity overestimates a count by less than 0.03% of all rows.
MAX_TRACKED_STREETS = 10_000


def estimate_distinct(sales_df: DataFrame) -> DataFrame:
    """Estimate distinct counts for each sale column, the business key and the full sale record."""
    hash_exprs = {
        name: F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in SALE_COLUMNS
    }
    hash_exprs |= {
        "business_key": _null_safe_hash(BUSINESS_KEY),
        "whole_sale": _null_safe_hash(SALE_COLUMNS),
    }
    partial_df = sales_df.groupBy(_merge_bucket()).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(hash_expr, HLL_PRECISION).alias(name)
            for name, hash_expr in hash_exprs.items()
        ),
    )
    merged_df = partial_df.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(_merged_estimate(name).alias(name) for name in hash_exprs),
    )
    estimates_df = merged_df.unpivot(
        "row_count", list(hash_exprs), "subject", "distinct_estimate"
    )
    return estimates_df.select("subject", "row_count", "distinct_estimate")


def estimate_quantiles(
    sales_df: DataFrame, group_col: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of ``value_col`` per non-null ``group_col``, with overall results under a null group."""
    partial_df = sales_df.groupBy(group_col, _merge_bucket()).agg(
        F.kll_sketch_agg_double(value_col, KLL_SIZE).alias("sketch")
    )
    merged_df = partial_df.rollup(group_col).agg(
        F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch")
    )
    quantiles = [
        F.struct(
            F.lit(percent).alias("quantile_pct"),
            F.kll_sketch_get_n_double("sketch").alias("sale_count"),
            F.kll_sketch_get_quantile_double("sketch", F.lit(percent / 100)).alias(
                value_col
            ),
        )
        for percent in percents
    ]
    return merged_df.select(group_col, F.inline(F.array(*quantiles)))


def sketch_buildings(sales_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count ``records`` and build an HLL ``sketch`` of buildings per town and month.

    Only includes sales within the policy period whose town is in the code list.
    """
    building_hash = F.xxhash64(
        normalize_string("street_name"), normalize_string("block")
    )
    return (
        sales_df.filter(in_period(policy) & is_in_code_list("town", policy))
        .dropna(subset=["street_name", "block"])
        .select(
            F.upper("town").alias("town"),
            F.trunc("month", "month").alias("month"),
            building_hash.alias("building"),
        )
        .groupBy("town", "month")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("building", HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_buildings_per_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct buildings with a sale per town, by month, by year and overall.

    Uses only the output of :func:`sketch_buildings`.
    """
    periods = F.array(
        format_year_month("month"), F.year("month").cast("string"), F.lit("all")
    )
    return (
        sketches_df.withColumn("period", F.explode(periods))
        .groupBy("town", "period")
        .agg(
            F.sum("records").alias("records"),
            _merged_estimate("sketch").alias("building_estimate"),
        )
    )


def estimate_frequent_streets(
    sales_df: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return approximate sale counts for streets with an estimated share of sales of at least ``min_share``."""
    if not 1 / MAX_TRACKED_STREETS < min_share <= 1:
        raise ValueError(
            f"min_share must be above {1 / MAX_TRACKED_STREETS} and at most 1"
        )
    street_key = F.to_json(
        F.array(normalize_string("town"), normalize_string("street_name"))
    )
    max_items = F.lit(MAX_TRACKED_STREETS)
    partial_df = (
        sales_df.dropna(subset=["town", "street_name"])
        .select(street_key.alias("street"))
        .groupBy(_merge_bucket())
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", "street", max_items).alias(
                "sketch"
            ),
        )
    )
    # Group by a constant to handle empty input: Spark cannot combine zero sketches in a global aggregation.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_records"),
        F.call_function("approx_top_k_combine", "sketch", max_items).alias("sketch"),
    )
    key_parts = F.from_json("item", "array<string>")
    return (
        merged_df.select(
            "total_records",
            F.inline(F.call_function("approx_top_k_estimate", "sketch", max_items)),
        )
        .filter(F.col("count") >= min_share * F.col("total_records"))
        .select(
            key_parts[0].alias("town"),
            key_parts[1].alias("street_name"),
            F.col("count").alias("record_estimate"),
            "total_records",
        )
    )


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("lane")


def _null_safe_hash(columns: Sequence[str]) -> Column:
    """Hash multiple columns along with their null flags, because Spark's hash skips nulls."""
    return F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))


def _merged_estimate(sketch_col: str) -> Column:
    """Return an aggregate expression that merges HLL sketches and estimates the distinct count.

    The estimate of an unmerged sketch depends on insertion order. Merging the result
    with itself makes the estimate depend only on the set of values.
    """
    merged_sketch = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))
