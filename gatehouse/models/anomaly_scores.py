"""Multivariate anomaly scoring for sales.

The mean and covariance of log price, log area, floor and lease year are estimated per flat type, excluding extreme
outliers. A sale's score is its Mahalanobis distance from its flat type's mean, so unusual combinations of individually
normal values also score high. Scores depend on proportions rather than absolute counts, so replicating the dataset
does not change them.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.models.features import floor_number
from gatehouse.operators.columns import with_columns_evaluated_once, normalize_text
from gatehouse.operators.lookup import attach
from gatehouse.runtime.scratch import stage
from gatehouse.schema import AREA, LEASE_YEAR, PRICE

# Minimum standard deviation per feature. Keeps the covariance invertible for flat types with near-identical sales.
MIN_STDDEVS = {"price": 0.05, "area": 0.02, "storey": 1.0, "lease": 2.0}
FEATURES = tuple(MIN_STDDEVS)

# Sales outside the 5th-95th percentile range by more than the width of that range are excluded from fitting.
FENCE_PERCENTILES = [0.05, 0.95]

# Penalty for a missing or invalid value, in standard deviations.
MISSING_VALUE_STDDEVS = 4.0
# Penalty for a rare flat type, in standard deviations per factor of e by which it is rarer than a typical sale's type.
RARITY_STDDEVS = 0.7
# Each flat type's moments are shrunk towards the pooled moments, weighted as this fraction of a typical type's sales.
POOLED_SHARE = 0.005

# Lease years are centred on this origin and clipped to this distance so that products cannot overflow.
_LEASE_ORIGIN, _LEASE_REACH = 1990, 1e6

_FEATURE_PAIRS = list(combinations_with_replacement(sorted(FEATURES), 2))
_MOMENT_COLUMNS = [*FEATURES, *("_".join(pair) for pair in _FEATURE_PAIRS)]


def score_anomalies(records: DataFrame) -> DataFrame:
    """Return each record's ``anomaly_score`` and its top contributor, ``main_factor``. Typical sales score about 2."""
    lease_offset = F.col(LEASE_YEAR) - _LEASE_ORIGIN
    features = stage(
        normalize_text(records).select(
            "record_id",
            "flat_type",
            F.log(PRICE).alias("price"),
            F.log(AREA).alias("area"),
            floor_number().alias("storey"),
            (
                F.signum(lease_offset)
                * F.least(F.abs(lease_offset), F.lit(_LEASE_REACH))
            ).alias("lease"),
        )
    )
    offsets = {
        f"{feature}_offset": F.coalesce(
            F.col(feature) - F.col(f"{feature}_centre"), F.lit(0.0)
        )
        for feature in FEATURES
    }
    centred = with_columns_evaluated_once(
        attach(features, _fit_distributions(_compute_moments(features)), ["flat_type"]),
        **offsets,
    )

    # Compute each feature's contribution to the squared distance.
    terms = {"flat_type": (F.col("rarity") * RARITY_STDDEVS) ** 2}
    for feature in FEATURES:
        weighted_offset = sum(
            _matrix_entry(feature, other) * F.col(f"{other}_offset")
            for other in FEATURES
        )
        terms[feature] = F.coalesce(
            F.col(f"{feature}_offset") * weighted_offset, F.lit(0.0)
        )
    contributions = {
        name: F.when(F.isnull(name), MISSING_VALUE_STDDEVS**2).otherwise(term)
        for name, term in terms.items()
    }

    main_factor = F.greatest(
        *(
            F.struct(F.col(name).alias("share"), F.lit(name).alias("name"))
            for name in contributions
        )
    )
    return with_columns_evaluated_once(centred, **contributions).select(
        "record_id",
        F.sqrt(F.abs(sum(map(F.col, contributions)))).alias("anomaly_score"),
        main_factor["name"].alias("main_factor"),
    )


def _compute_moments(features: DataFrame) -> DataFrame:
    """Count ``sales`` and inliers (``examples``) per flat type, and sum the inliers' features and pairwise products."""
    ranges = [
        F.percentile_approx(feature, FENCE_PERCENTILES, 200).alias(f"{feature}_range")
        for feature in FEATURES
    ]
    is_inlier = F.lit(True)
    for feature in FEATURES:
        low, high = (F.col(f"{feature}_range")[i] for i in (0, 1))
        is_inlier &= F.col(feature).between(low - (high - low), high + (high - low))
    flagged = with_columns_evaluated_once(
        attach(features, features.groupBy("flat_type").agg(*ranges), ["flat_type"]),
        ordinary=is_inlier,
    )
    values = [*map(F.col, FEATURES), *(F.col(a) * F.col(b) for a, b in _FEATURE_PAIRS)]
    sums = [
        F.sum(F.when(F.col("ordinary"), value).otherwise(0)).alias(name)
        for name, value in zip(_MOMENT_COLUMNS, values)
    ]
    counts = F.count("*").cast("double").alias("sales"), F.count_if("ordinary").alias(
        "examples"
    )
    return stage(flagged.groupBy("flat_type").agg(*counts, *sums))


def _fit_distributions(moments: DataFrame) -> DataFrame:
    """Estimate each flat type's ``rarity``, mean and inverse covariance matrix (one column per feature pair)."""
    typical_count, *pooled_means = moments.agg(
        F.try_divide(F.sum(F.col("sales") ** 2), F.sum("sales")),
        *(F.try_divide(F.sum(name), F.sum("examples")) for name in _MOMENT_COLUMNS),
    ).first()
    prior_weight = F.lit(typical_count) * POOLED_SHARE
    means = {
        name: (F.col(name) + prior_weight * mean) / (F.col("examples") + prior_weight)
        for name, mean in zip(_MOMENT_COLUMNS, pooled_means)
    }
    distributions = moments.withColumns(means).select(
        "flat_type",
        F.greatest(F.log(F.lit(typical_count) / F.col("sales")), F.lit(0.0)).alias(
            "rarity"
        ),
        *(F.col(feature).alias(f"{feature}_centre") for feature in FEATURES),
        *(_covariance(a, b).alias(f"{a}_{b}") for a, b in _FEATURE_PAIRS),
    )
    # Applying the sweep operator to every pivot of a symmetric matrix yields its negated inverse (Goodnight, 1979).
    for pivot in FEATURES:
        distributions = distributions.withColumns(
            {f"{a}_{b}": _sweep_entry(a, b, pivot) for a, b in _FEATURE_PAIRS}
        )
    return distributions.withColumns(
        {f"{a}_{b}": -_matrix_entry(a, b) for a, b in _FEATURE_PAIRS}
    )


def _matrix_entry(row: str, col: str) -> Column:
    return F.col("_".join(sorted((row, col))))


def _covariance(row: str, col: str) -> Column:
    return (
        _matrix_entry(row, col)
        - F.col(row) * F.col(col)
        + (MIN_STDDEVS[row] ** 2 if row == col else 0)
    )


def _sweep_entry(row: str, col: str, pivot: str) -> Column:
    if pivot in (row, col):
        return F.try_divide(
            F.lit(-1.0) if row == col else _matrix_entry(row, col),
            _matrix_entry(pivot, pivot),
        )
    return _matrix_entry(row, col) - F.try_divide(
        _matrix_entry(row, pivot) * _matrix_entry(col, pivot),
        _matrix_entry(pivot, pivot),
    )
