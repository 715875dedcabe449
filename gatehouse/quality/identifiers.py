"""Checks for two weaknesses of the resale identifier: collisions and brute-force recovery from its hash."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.identifier import PREFIX, identifier_hash
from gatehouse.operators.columns import with_columns_evaluated_once, normalize_text
from gatehouse.operators.skew import hash_key
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.runtime.scratch import stage
from gatehouse.schema import (
    BUILDING_KEY,
    BUSINESS_KEY,
    HASHED_IDENTIFIER,
    IDENTIFIER,
    TEXT_COLUMNS,
)


def find_identifier_collisions(sales: DataFrame) -> DataFrame:
    """Return identifiers shared by different sales, with distinct counts of their years, towns and buildings."""
    sales = with_columns_evaluated_once(
        sales, **{IDENTIFIER: F.col(IDENTIFIER)}
    ).filter(F.col(IDENTIFIER).isNotNull())
    sale_counts = (
        normalize_text(sales, TEXT_COLUMNS).groupBy(IDENTIFIER, *BUSINESS_KEY).count()
    )
    return (
        sale_counts.groupBy(IDENTIFIER)
        .agg(
            F.sum("count").alias("records"),
            F.count("*").alias("distinct_sales"),
            F.count_distinct(F.year("month")).alias("distinct_years"),
            F.count_distinct("town").alias("distinct_towns"),
            F.count_distinct(F.struct(*BUILDING_KEY)).alias("distinct_buildings"),
        )
        .filter(F.col("distinct_sales") > 1)
    )


def recover_identifiers(
    hashed_layer: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each distinct hash with its identifier, brute-forced from the known format, or null if none matches.

    Run this before releasing a hashed layer. It reads only the hash column.
    """
    non_null_rows = hashed_layer.dropna(subset=HASHED_IDENTIFIER)
    hash_counts = stage(
        non_null_rows.groupBy(HASHED_IDENTIFIER).agg(F.count("*").alias("records"))
    )
    # Prefilter candidates on an 8-byte digest of each hash. Spark broadcasts this table if small, and shuffles otherwise.
    digests = stage(hash_counts.select(F.xxhash64(HASHED_IDENTIFIER).alias("digest")))
    candidates = enumerate_valid_identifiers(hashed_layer.sparkSession, policy)
    matches = with_columns_evaluated_once(
        candidates, digest=F.xxhash64(identifier_hash(IDENTIFIER))
    ).join(digests, "digest", "semi")
    matches = with_columns_evaluated_once(
        matches.select(IDENTIFIER), **{HASHED_IDENTIFIER: identifier_hash(IDENTIFIER)}
    )
    # Force a sort-merge join: Spark estimates size from the 1,000 pre-explode rows and would broadcast millions of matches.
    recovered = matches.withColumnRenamed(IDENTIFIER, "recovered_identifier").hint(
        "merge"
    )
    return hash_counts.join(recovered, HASHED_IDENTIFIER, "left")


def enumerate_valid_identifiers(
    spark: SparkSession, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Generate every possible identifier for a valid sale: about a million per initial of an allowed town."""

    def explode_values(values: list[str]) -> Column:
        return F.explode(F.lit(values).cast("array<string>"))

    return (
        spark.range(1000)
        .select(F.lpad(F.col("id").cast("string"), 3, "0").alias("block"))
        .withColumn("price", explode_values([str(code) for code in range(10, 100)]))
        .withColumn("month", explode_values([f"{month:02d}" for month in range(1, 13)]))
        .withColumn(
            "town", explode_values(sorted({town[0] for town in policy.towns if town}))
        )
        .select(
            F.concat(F.lit(PREFIX), "block", "price", "month", "town").alias(IDENTIFIER)
        )
    )
