"""Build the price history (SCD Type 2) for each business key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatehouse.operators.columns import normalize_text
from gatehouse.operators.lookup import attach
from gatehouse.operators.skew import find_hot_keys, hash_key, get_shuffle_partitions
from gatehouse.runtime.scratch import stage
from gatehouse.schema import BUSINESS_KEY, PRICE

ARRIVAL_ORDER = ("received_at", "record_id")
HISTORY_COLUMNS = (
    "record_id",
    "first_record_id",
    "version_no",
    PRICE,
    "valid_from",
    "valid_to",
)

_KEY = ("key_hash", *BUSINESS_KEY)


def build_price_history(records: DataFrame) -> DataFrame:
    """Return one version per record that sets a new maximum price for its normalised business key.

    A version is valid from its ``received_at`` until the next version's; ``valid_to`` is null for the current version.
    """
    sales = normalize_text(
        records.filter(F.col(PRICE).isNotNull()).select(
            *BUSINESS_KEY, PRICE, *ARRIVAL_ORDER
        )
    )
    hot_keys = find_hot_keys(sales, BUSINESS_KEY)
    regular_sales, skewed_sales = hot_keys.split(
        sales.withColumn("key_hash", hash_key(BUSINESS_KEY))
    )
    history = _add_version_columns(
        _filter_new_max_prices(regular_sales, _KEY), _KEY
    ).select(*HISTORY_COLUMNS)
    return (
        history.unionByName(_build_skewed_history(skewed_sales))
        if hot_keys
        else history
    )


def _build_skewed_history(sales: DataFrame) -> DataFrame:
    """Build the price history for hot keys that have too many records for a single task.

    Records are range-partitioned into consecutive slices and processed in parallel. State is carried
    across slices through summary tables with one row per key and slice.
    """
    slice_keys = ["slice", *_KEY]
    partitioned = sales.repartitionByRange(
        get_shuffle_partitions(sales), "key_hash", *ARRIVAL_ORDER
    )
    sliced = stage(partitioned.withColumn("slice", F.spark_partition_id()))
    slice_window = Window.partitionBy(*_KEY).orderBy("slice")

    max_prices = sliced.groupBy(*slice_keys).agg(F.max(PRICE).alias("top"))
    previous_max_prices = max_prices.select(
        *slice_keys, F.max("top").over(_preceding_rows(slice_window)).alias("bar")
    )
    candidates = _filter_above_previous_max(
        attach(sliced, previous_max_prices, slice_keys)
    )
    versions = stage(
        _add_version_columns(_filter_new_max_prices(candidates, slice_keys), slice_keys)
    )

    slice_stats = versions.groupBy(*slice_keys, "first_record_id").agg(
        F.count("*").alias("versions"), F.min("valid_from").alias("starts")
    )
    slice_boundaries = slice_stats.select(
        *slice_keys,
        F.first("first_record_id").over(slice_window).alias("first_of_key"),
        F.coalesce(
            F.sum("versions").over(_preceding_rows(slice_window)), F.lit(0)
        ).alias("versions_before"),
        F.lead("starts").over(slice_window).alias("next_starts"),
    )
    global_version_columns = {
        "first_record_id": F.col("first_of_key"),
        "version_no": (F.col("versions_before") + F.col("version_no")).cast("int"),
        "valid_to": F.coalesce("valid_to", "next_starts"),
    }
    return (
        attach(versions, slice_boundaries, slice_keys)
        .withColumns(global_version_columns)
        .select(*HISTORY_COLUMNS)
    )


def _filter_new_max_prices(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    arrival_window = Window.partitionBy(*keys).orderBy(*ARRIVAL_ORDER)
    return _filter_above_previous_max(
        sales.withColumn("bar", F.max(PRICE).over(_preceding_rows(arrival_window)))
    )


def _filter_above_previous_max(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("bar").isNull() | (F.col(PRICE) > F.col("bar"))).drop(
        "bar"
    )


def _add_version_columns(price_changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    arrival_window = Window.partitionBy(*keys).orderBy(*ARRIVAL_ORDER)
    return price_changes.withColumns(
        {
            "first_record_id": F.first("record_id").over(arrival_window),
            "version_no": F.row_number().over(arrival_window),
            "valid_from": F.col("received_at"),
            "valid_to": F.lead("received_at").over(arrival_window),
        }
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
