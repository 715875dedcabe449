"""Least squares regression with numeric features and categorical fixed effects.

These terms are often collinear, for instance when a flat type occurs in only one
town. Spark ML then falls back on an iterative approximation. This module builds
the normal equations in one aggregation and takes their minimum-norm solution, so
fitted values are exact even when the design matrix is rank deficient.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.runtime.actions import create_small_dataframe

INTERCEPT = "constant"

# Relative singular value cutoff below which the scaled terms are treated as collinear.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class AdditiveModel:
    """A linear model with an intercept (``constant``), numeric ``slopes`` and per-level categorical ``effects``.

    Each factor's effects are centred on zero, so an effect is the difference from the average level.
    """

    constant: float
    slopes: Mapping[str, float]
    effects: Mapping[str, Mapping[str, float]]

    def prediction(self) -> Column:
        """Return an expression for the fitted value. Unseen levels contribute zero."""
        total = F.lit(self.constant)
        for name, slope in self.slopes.items():
            total += F.col(name) * slope
        for name, level_effects in self.effects.items():
            effect_map = F.map_from_arrays(
                F.lit(list(level_effects)), F.lit(list(level_effects.values()))
            )
            total += F.coalesce(effect_map[F.col(name).cast("string")], F.lit(0.0))
        return total

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table of ``term``, ``level`` and ``coefficient``."""
        rows = [
            (name, None, slope)
            for name, slope in {INTERCEPT: self.constant, **self.slopes}.items()
        ]
        rows += [
            (name, *effect)
            for name, level_effects in self.effects.items()
            for effect in level_effects.items()
        ]
        coefficients_df = create_small_dataframe(
            spark, rows, "term string, level string, coefficient double"
        )
        coefficients_df.coalesce(1).write.parquet(path, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        """Load a model written to ``path`` by :meth:`save`."""
        slopes, effects = {}, {}
        for term, level, coefficient in spark.read.parquet(path).collect():
            if level is None:
                slopes[term] = coefficient
            else:
                effects.setdefault(term, {})[level] = coefficient
        return cls(slopes.pop(INTERCEPT), slopes, effects)


def fit_additive_model(
    df: DataFrame, target: str, numeric_cols: Sequence[str], factors: Sequence[str]
) -> AdditiveModel | None:
    """Fit ``target`` by ordinary least squares, or return None if ``df`` is empty. Input columns must be non-null.

    Only the entries of the normal equations (sums overall, per level and per pair of levels) are collected to the
    driver, regardless of how many factor combinations occur.
    """
    terms = [F.lit(1.0), *map(F.col, numeric_cols), F.col(target)]
    row_idx, col_idx = np.triu_indices(len(terms))
    sums = {
        f"sum_{i}_{j}": F.sum(terms[i] * terms[j]) for i, j in zip(row_idx, col_idx)
    }
    grouped = df.groupBy(*(F.col(name).cast("string").alias(name) for name in factors))
    grouped = grouped.agg(*(total.alias(name) for name, total in sums.items()))
    marginals = grouped.groupingSets(
        [subset for size in range(3) for subset in combinations(factors, size)],
        *factors,
    )
    moments = {}
    for *values, totals in marginals.agg(F.array(*map(F.sum, sums))).collect():
        moment = moments[
            tuple(level for level in zip(factors, values) if level[1] is not None)
        ] = np.eye(len(terms))
        moment[row_idx, col_idx] = moment[col_idx, row_idx] = totals
    if not (levels := sorted(key[0] for key in moments if len(key) == 1)):
        return None
    intercept, *coefficients = _solve_normal_equations(levels, moments).tolist()

    effects = {name: {} for name in factors}
    for (name, level), effect in zip(levels, coefficients[len(numeric_cols) :]):
        effects[name][level] = effect
    for name, level_effects in effects.items():
        mean_effect = fmean(level_effects.values())
        effects[name] = {
            level: effect - mean_effect for level, effect in level_effects.items()
        }
        intercept += mean_effect
    return AdditiveModel(intercept, dict(zip(numeric_cols, coefficients)), effects)


def _solve_normal_equations(
    levels: list[tuple[str, str]], moments: Mapping[tuple, np.ndarray]
) -> np.ndarray:
    """Solve for the intercept, slopes and effects, in that order.

    ``moments`` maps each tuple of zero, one or two ``levels`` to the cross-product matrix of the terms over the
    matching rows, with the intercept first and the target last.
    """
    overall = moments[()]
    level_sums = np.array([moments[(level,)][0] for level in levels])
    level_index = {level: i for i, level in enumerate(levels)}
    counts = np.zeros((len(levels), len(levels)))
    for key in filter(None, moments):
        counts[level_index[key[0]], level_index[key[-1]]] = counts[
            level_index[key[-1]], level_index[key[0]]
        ] = moments[key][0, 0]
    xtx = np.block(
        [[overall[:-1, :-1], level_sums[:, :-1].T], [level_sums[:, :-1], counts]]
    )
    xty = np.concatenate([overall[:-1, -1], level_sums[:, -1]])

    scale = np.sqrt(np.diag(xtx))
    scale[scale == 0] = 1
    return (
        np.linalg.lstsq(
            xtx / np.outer(scale, scale), xty / scale, rcond=_RANK_TOLERANCE
        )[0]
        / scale
    )
