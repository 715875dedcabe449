"""Near-duplicate detection for records and street names, without pairwise comparisons.

Two items differ in at most one position if they are equal once that position is masked.
Each item gets one signature per position, items that share a signature are linked,
and the clusters are the connected components. A signature is two independently
seeded 64-bit hashes, which makes the collision probability negligible at any realistic scale.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.columns import normalize_text
from gatehouse.operators.components import (
    connected_components,
    build_group_edges,
    find_group_members,
)
from gatehouse.operators.lookup import attach
from gatehouse.runtime.scratch import stage
from gatehouse.schema import BUILDING_KEY, SALE_COLUMNS, STREET_KEY

SIGNATURE_COLUMNS = ["signature_a", "signature_b"]

# Long names are split into chunks, so that the rest of the name is hashed per chunk rather than per character.
CHUNK_LENGTH = 128


def cluster_near_duplicates(records: DataFrame) -> DataFrame:
    """Transitively cluster records that differ in at most one sale column after text normalisation.

    Returns only records with a near-duplicate, along with their cluster's lowest ``record_id`` and size.
    """
    sales = normalize_text(
        records.select(F.col("record_id").alias("node"), *SALE_COLUMNS)
    )
    members = stage(
        connected_components(
            build_group_edges(_leave_one_out_signatures(sales), SIGNATURE_COLUMNS)
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    clustered = attach(members, clusters, ["component"])
    return clustered.select(
        F.col("node").alias("record_id"), "cluster_id", "cluster_size"
    )


def cluster_street_spellings(records: DataFrame) -> DataFrame:
    """Map each street name to its most frequent spelling within the town.

    Names are variants of one street if they have an edit distance of one and share a block, or are
    transitively linked that way. Requiring a shared block keeps ``ROAD 1`` and ``ROAD 2`` separate.
    """
    addresses = normalize_text(
        records.dropna(subset=list(STREET_KEY)).select("record_id", *BUILDING_KEY)
    )
    buildings = stage(
        addresses.groupBy(*BUILDING_KEY).agg(
            F.count("*").alias("records"), F.min("record_id").alias("node")
        )
    )
    streets = stage(
        buildings.groupBy(*STREET_KEY).agg(
            F.sum("records").alias("records"), F.min("node").alias("node")
        )
    )

    # Limit the per-block fan-out to signatures shared by at least two street names in a town.
    shared_signatures = (
        find_group_members(_single_edit_signatures(streets), SIGNATURE_COLUMNS)
        .groupBy("node")
        .agg(F.collect_list(F.struct(*SIGNATURE_COLUMNS)).alias("signatures"))
    )
    candidates = streets.join(shared_signatures, "node").drop("records")
    blocks = attach(
        buildings.dropna(subset="block").select(*BUILDING_KEY),
        candidates,
        STREET_KEY,
        "inner",
    )
    edges = build_group_edges(
        blocks.select("node", "block", F.inline("signatures")),
        ["block", *SIGNATURE_COLUMNS],
    )

    spellings = streets.join(connected_components(edges), "node", "left")
    spellings = stage(
        spellings.withColumn("component", F.coalesce("component", "node"))
    )
    clusters = spellings.groupBy("component").agg(
        F.min(F.struct(-F.col("records"), "street_name"))["street_name"].alias(
            "usual_name"
        ),
        F.count("*").alias("spellings"),
    )
    return attach(spellings, clusters, ["component"]).select(
        *STREET_KEY, "records", "usual_name", "spellings"
    )


def _leave_one_out_signatures(sales: DataFrame) -> DataFrame:
    """Compute a signature per ``node`` and sale column by XORing that column's hash out of the combined row hash."""
    column_hashes = {
        f"{sig_col}_{name}": F.xxhash64(
            F.lit(f"{sig_col}_{name}"), F.col(name).isNull(), name
        )
        for sig_col in SIGNATURE_COLUMNS
        for name in SALE_COLUMNS
    }
    row_hashes = {
        sig_col: reduce(_xor, (F.col(f"{sig_col}_{name}") for name in SALE_COLUMNS))
        for sig_col in SIGNATURE_COLUMNS
    }
    signatures = [
        F.struct(
            *(
                _xor(F.col(sig_col), F.col(f"{sig_col}_{name}")).alias(sig_col)
                for sig_col in SIGNATURE_COLUMNS
            )
        )
        for name in SALE_COLUMNS
    ]
    return (
        sales.withColumns(column_hashes)
        .withColumns(row_hashes)
        .select("node", F.inline(F.array(*signatures)))
    )


def _single_edit_signatures(streets: DataFrame) -> DataFrame:
    """Compute street name signatures per ``node``, with a wildcard substituted or inserted at each position.

    Two different names share a signature if and only if they differ by one substitution, insertion or deletion.
    """
    name = F.col("street_name")
    mask_length = F.col("covered")
    start = F.col("start")
    position = F.col("place")
    last_position = F.length(name) - mask_length
    chunks = (
        streets.withColumn("covered", F.explode(F.lit([0, 1])))
        .filter(last_position >= 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_position, F.lit(CHUNK_LENGTH)))
        )
    )
    prefix = F.left(name, start)
    suffix = F.substr(name, start + CHUNK_LENGTH + mask_length + 1)
    chunks = chunks.select(
        "node",
        "covered",
        F.substr(name, start + 1, CHUNK_LENGTH + mask_length).alias("stretch"),
        F.least(last_position - start, F.lit(CHUNK_LENGTH - 1)).alias("last_place"),
        *(
            F.xxhash64(F.lit(sig_col), "town", prefix, suffix).alias(sig_col)
            for sig_col in SIGNATURE_COLUMNS
        ),
    )
    left = F.left("stretch", position)
    right = F.substr("stretch", position + mask_length + 1)
    return chunks.withColumn(
        "place", F.explode(F.sequence(F.lit(0), "last_place"))
    ).select(
        "node",
        *(
            F.xxhash64(sig_col, left, right).alias(sig_col)
            for sig_col in SIGNATURE_COLUMNS
        ),
    )


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)
