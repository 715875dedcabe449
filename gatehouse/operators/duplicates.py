"""Deduplicate sales, keeping the highest-priced sale per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.names import column
from gatehouse.operators.sieve import Sieve, fingerprint
from gatehouse.operators.skew import find_hot_keys, hash_key, get_shuffle_partitions
from gatehouse.operators.verdict import Verdict
from gatehouse.schema import (
    FAIL_REASON,
    IDENTIFIER,
    INGEST_METADATA_COLUMNS,
    PRICE,
    SALE_COLUMNS,
)

DUPLICATE_KEY = "duplicate_key_lower_price"
DUPLICATE_IDENTIFIER = "transform_duplicate_identifier"

_HASH = "__hash"
_SALT = "__salt"
_OUTRANKED = "__outranked"


def reject_duplicate_keys(sales: DataFrame) -> Verdict:
    """Among sales that match on everything except price, keep the highest-priced and reject the rest.

    The key includes unknown columns and excludes ingest metadata. Nulls compare equal, null prices
    rank last, and ties go to the lowest ``record_id`` if that column exists.
    Sales with a unique key pass without a shuffle.
    """
    keys = [
        name
        for name in sales.columns
        if name != PRICE and name not in INGEST_METADATA_COLUMNS
    ]
    tiebreakers = [name for name in INGEST_METADATA_COLUMNS if name in sales.columns]
    duplicate_filter = Sieve.of_repeated(keys, sales).staged()
    verdict = keep_first(
        duplicate_filter.caught(sales),
        keys,
        price_desc_order(tiebreakers),
        DUPLICATE_KEY,
    )
    return Verdict(
        verdict.rows.unionByName(
            duplicate_filter.missed(sales), allowMissingColumns=True
        )
    )


def reject_duplicate_identifiers(sales: DataFrame) -> Verdict:
    """Keep the highest-priced sale per identifier and reject the rest, even if they are different sales.

    Ties go to the lowest ``record_id`` or, if that column is absent, to the sale that sorts first.
    Sales below their identifier's maximum price are rejected without a shuffle.
    """
    if "record_id" in sales.columns:
        tiebreakers = ["record_id"]
    else:
        tiebreakers = [
            *SALE_COLUMNS,
            *(name for name in sales.columns if name not in SALE_COLUMNS),
        ]
    filter_keys = [IDENTIFIER, PRICE]
    max_prices = sales.groupBy(IDENTIFIER).agg(F.max(PRICE).alias(PRICE))
    max_price_filter = Sieve.of_fingerprints(
        filter_keys, max_prices.select(fingerprint(filter_keys))
    ).staged()
    verdict = keep_first(
        max_price_filter.caught(sales),
        [IDENTIFIER],
        price_desc_order(tiebreakers),
        DUPLICATE_IDENTIFIER,
    )
    return Verdict(
        verdict.rows.unionByName(
            max_price_filter.missed(sales).withColumn(
                FAIL_REASON, F.lit(DUPLICATE_IDENTIFIER)
            )
        )
    )


def price_desc_order(tiebreakers: Sequence[str] = ()) -> list[Column]:
    """Return sort expressions for price descending, then ``tiebreakers`` ascending, all with nulls last."""
    return [
        F.desc_nulls_last(PRICE),
        *(column(name).asc_nulls_last() for name in tiebreakers),
    ]


def winning_records(
    records: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``record_id`` and price of the highest-priced record per key, plus any extra ``aggregates``.

    Use this when the rejected duplicates are not needed; unlike a window ranking, it allows map-side aggregation.
    """
    grouped = records.groupBy(hash_key(keys).alias(_HASH), *keys)
    return grouped.agg(
        highest_price_record_id().alias("record_id"),
        F.max(PRICE).alias(PRICE),
        *aggregates
    ).drop(_HASH)


def highest_price_record_id(among: Column | None = None) -> Column:
    """Return an aggregate for the lowest ``record_id`` at the highest price, optionally filtered by ``among``."""
    sort_key = F.struct(F.col(PRICE).isNull(), -F.col(PRICE), "record_id")
    return F.min(sort_key if among is None else F.when(among, sort_key))["record_id"]


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], reason: str
) -> Verdict:
    """Keep the first row per key according to ``order`` and reject the others with ``reason``.

    Non-skewed keys need one shuffle. Hot keys are salted and ranked in two phases: first within
    each salt bucket, then across the top row of each bucket.
    """
    key_cols = [F.col(_HASH), *map(column, keys)]

    def is_duplicate(*partition_cols: Column) -> Column:
        return (
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order)) > 1
        )

    def flag_bucket_duplicates(salted_df: DataFrame) -> DataFrame:
        # An explicit partition count stops AQE from coalescing the salt buckets, which look small once compressed.
        repartitioned_df = salted_df.repartition(
            get_shuffle_partitions(rows), _HASH, _SALT
        )
        return repartitioned_df.withColumn(
            _OUTRANKED, F.col(_OUTRANKED) | is_duplicate(F.col(_SALT), *key_cols)
        )

    hot_keys = find_hot_keys(rows, keys)
    non_skewed_df, skewed_df = hot_keys.split(rows.withColumn(_HASH, hash_key(keys)))
    flagged_df = non_skewed_df.withColumn(_OUTRANKED, is_duplicate(*key_cols))
    if hot_keys:
        partial_df = flag_bucket_duplicates(
            skewed_df.withColumns(
                {_SALT: hot_keys.salt(rows), _OUTRANKED: F.lit(False)}
            )
        )
        # Duplicates keep their salt to stay distributed. Each bucket's top row gets a null salt so they rank together.
        final_df = flag_bucket_duplicates(
            partial_df.withColumn(_SALT, F.when(F.col(_OUTRANKED), F.col(_SALT)))
        )
        flagged_df = flagged_df.unionByName(final_df.drop(_SALT))
    return Verdict.rejecting(flagged_df, F.col(_OUTRANKED), reason).without(
        _HASH, _OUTRANKED
    )
