"""Generate resale identifiers and hash them for publication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.identifier import (
    identifier_hash,
    price_code,
    resale_identifier,
)
from gatehouse.functions.numbers import truncated_mean
from gatehouse.operators.lookup import attach
from gatehouse.schema import HASHED_IDENTIFIER, IDENTIFIER, PRICE

_MONTH = "__month"
_PRICE_CODE = "__price_code"


def compute_monthly_average_prices(sales: DataFrame) -> DataFrame:
    """Compute ``price_count``, ``avg_price`` and ``price_code`` per month, town and flat type, excluding null keys."""
    return (
        sales.dropna(subset=["month", "town", "flat_type"])
        .groupBy(F.trunc("month", "month").alias("month"), "town", "flat_type")
        .agg(
            F.count(PRICE).alias("price_count"),
            F.avg(PRICE).alias("avg_price"),
            truncated_mean(PRICE).alias("whole_mean"),
        )
        .withColumn("price_code", price_code("whole_mean"))
        .drop("whole_mean")
    )


def with_identifier(sales: DataFrame) -> DataFrame:
    """Add ``resale_identifier``. Its price code depends on all ``sales`` with the same month, town and flat type."""
    price_codes = compute_monthly_average_prices(sales).select(
        F.col("month").alias(_MONTH),
        "town",
        "flat_type",
        F.col("price_code").alias(_PRICE_CODE),
    )
    joined_df = attach(
        sales.withColumn(_MONTH, F.trunc("month", "month")),
        price_codes,
        [_MONTH, "town", "flat_type"],
    )
    return joined_df.withColumn(
        IDENTIFIER, resale_identifier("block", _PRICE_CODE, "month", "town")
    ).drop(_MONTH, _PRICE_CODE)


def with_identifier_hash(sales: DataFrame) -> DataFrame:
    """Add ``resale_identifier_hashed``, keeping the plaintext identifier."""
    return sales.withColumn(HASHED_IDENTIFIER, identifier_hash(IDENTIFIER))


def replace_identifier_with_hash(sales: DataFrame) -> DataFrame:
    """Replace the plaintext identifier with its hash."""
    return with_identifier_hash(sales).drop(IDENTIFIER)
