"""Cluster buildings into market segments by flat size, lease year and price level."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.models.features import plausible_lease_year
from gatehouse.operators.columns import normalize_text
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.runtime.scratch import stage_and_measure
from gatehouse.schema import AREA, BUILDING_KEY, LEASE_YEAR

FEATURES = ("mean_area", "mean_lease_year", "mean_log_unit_price")

# A feature whose standard deviation is this small relative to its mean is constant up to floating-point noise.
_CONSTANT_TOLERANCE = 1e-12


def segment_buildings(
    sales: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    num_segments: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return one row per building in the plausible sales, with its ``FEATURES`` and k-means ``segment``.

    Features are standardised to unit variance so that none dominates because of its scale.
    """
    valid_df = sales.filter(plausible_lease_year(policy).isNotNull()).dropna(
        subset=list(BUILDING_KEY)
    )
    buildings, building_count, _ = stage_and_measure(
        normalize_text(valid_df)
        .groupBy(*BUILDING_KEY)
        .agg(
            F.avg(AREA).alias("mean_area"),
            F.avg(LEASE_YEAR).alias("mean_lease_year"),
            F.avg(F.log("unit_price")).alias("mean_log_unit_price"),
        )
    )
    if building_count < 2:
        return buildings.withColumn("segment", F.lit(0))

    feature_stats = buildings.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in FEATURES)
    ).first()
    scaled_features = [
        (
            (F.col(feature) - mean) / stddev
            if stddev > abs(mean) * _CONSTANT_TOLERANCE
            else F.lit(0.0)
        )
        for feature, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    features_df = buildings.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.02,
        solver="row",
        predictionCol="segment",
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def compute_segment_centroids(segmented_df: DataFrame) -> DataFrame:
    """Compute the building count and unscaled feature means for each segment."""
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("buildings"), *(F.avg(c).alias(c) for c in FEATURES)
    )
