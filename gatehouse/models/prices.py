"""Log-price models: a simple hedonic regression for explanation and a richer model for prediction."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.rules import is_in_code_list
from gatehouse.models.features import floor_number, plausible_lease_year
from gatehouse.models.least_squares import AdditiveModel, fit_additive_model
from gatehouse.operators.columns import normalize_text, unpivot
from gatehouse.operators.lookup import attach
from gatehouse.operators.quantiles import compute_exact_quantiles
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.runtime.actions import run_concurrently
from gatehouse.runtime.scratch import stage
from gatehouse.schema import AREA, BUILDING_KEY, PRICE, STREET_KEY

# Lease years are centred on this year to keep the normal equations well conditioned.
BASE_LEASE_YEAR = 1990

# An absolute log residual this large in the initial fit is treated as a data entry error and excluded from training.
OUTLIER_RESIDUAL_THRESHOLD = 0.45

# Street and building premiums are shrunk towards their prior with this many pseudo-observations.
SHRINKAGE_PRIOR_COUNT = 2

_EMPTY_MODEL = AdditiveModel(0.0, {}, {})


def fit_hedonic_model(
    sales: DataFrame, policy: Policy = DEFAULT_POLICY
) -> tuple[AdditiveModel, DataFrame]:
    """Regress log price on lease year, floor, log area, town, flat type and sale year.

    No regularisation or outlier removal is applied. Returns the model and the plausible sales that have all
    these features, with ``expected_price`` and ``price_ratio`` (actual / expected) added.
    """
    numeric_cols = ["lease_year_since_1990", "floor", "log_area"]
    features_df = _with_features(sales, policy).dropna(subset=numeric_cols)
    model = (
        fit_additive_model(
            features_df, "log_price", numeric_cols, ["town", "flat_type", "sale_year"]
        )
        or _EMPTY_MODEL
    )
    fitted_df = features_df.withColumn("expected_price", F.exp(model.prediction()))
    return model, fitted_df.withColumn(
        "price_ratio", F.try_divide(PRICE, "expected_price")
    )


@dataclass(frozen=True)
class Valuer:
    """Predicts prices from a flat's features plus street and building premiums estimated from the residuals."""

    features: AdditiveModel
    street_premiums: DataFrame
    building_premiums: DataFrame
    policy: Policy = DEFAULT_POLICY

    @classmethod
    def train(cls, sales: DataFrame, policy: Policy = DEFAULT_POLICY) -> "Valuer":
        """Train on plausible sales. Predictions use the price level of the latest training year.

        Sales with the same building, features and year are averaged into one example, so duplicates add no weight.
        """
        numeric_cols = [
            "lease_year_since_1990",
            "no_lease_year",
            "floor",
            "no_floor",
            "log_area",
        ]
        factors = ["town", "flat_type", "flat_model", "sale_year"]
        grouped = _impute_features(sales, policy).groupBy(
            "street_name", "block", *numeric_cols, *factors
        )
        train_df = stage(grouped.agg(F.avg("log_price").alias("log_price")))

        initial_model = (
            fit_additive_model(train_df, "log_price", numeric_cols, factors)
            or _EMPTY_MODEL
        )
        inliers = train_df.filter(
            F.abs(F.col("log_price") - initial_model.prediction())
            < OUTLIER_RESIDUAL_THRESHOLD
        )
        model = (
            fit_additive_model(inliers, "log_price", numeric_cols, factors)
            or initial_model
        )
        residuals = inliers.select(
            *BUILDING_KEY, (F.col("log_price") - model.prediction()).alias("residual")
        )
        return cls(
            _rebase_to_latest_year(model),
            *_compute_location_premiums(residuals),
            policy,
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_price`` to plausible sales, without using their actual prices."""
        joined_df = attach(
            _impute_features(sales, self.policy), self.street_premiums, STREET_KEY
        )
        joined_df = attach(joined_df, self.building_premiums, BUILDING_KEY)
        premium = F.coalesce("building_premium", "street_premium", F.lit(0.0))
        return joined_df.select(
            *sales.columns,
            F.exp(self.features.prediction() + premium).alias("predicted_price"),
        )

    def save(self, path: str) -> None:
        """Write the coefficients and both premium tables under ``path``."""
        run_concurrently(
            lambda: self.features.save(
                self.street_premiums.sparkSession, f"{path}/features"
            ),
            lambda: self.street_premiums.write.parquet(
                f"{path}/streets", mode="overwrite"
            ),
            lambda: self.building_premiums.write.parquet(
                f"{path}/buildings", mode="overwrite"
            ),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, policy: Policy = DEFAULT_POLICY
    ) -> "Valuer":
        """Load a valuer written under ``path`` by :meth:`save`."""
        premiums = (
            spark.read.parquet(f"{path}/{name}") for name in ("streets", "buildings")
        )
        return cls(AdditiveModel.load(spark, f"{path}/features"), *premiums, policy)


def compute_prediction_errors(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the median absolute relative error (``median_error``) of the ``model`` and a ``baseline``.

    The baseline predicts the training mean per town and flat type, or the overall mean for an unseen combination.
    """
    keys = ["town", "flat_type"]
    overall_mean = train_df.agg(F.avg(PRICE)).first()[0]
    joined_df = attach(
        predictions, train_df.groupBy(*keys).agg(F.avg(PRICE).alias("pair_mean")), keys
    )
    estimates = {
        "model": F.col("predicted_price"),
        "baseline": F.coalesce("pair_mean", F.lit(overall_mean)),
    }
    errors = {
        name: F.abs(estimate - F.col(PRICE)) / F.col(PRICE)
        for name, estimate in estimates.items()
    }
    errors_df = unpivot(joined_df, errors, "predictor", "error")
    return compute_exact_quantiles(
        errors_df, ["predictor"], "error", {"median_error": 0.5}
    )


def _with_features(sales: DataFrame, policy: Policy) -> DataFrame:
    return sales.withColumns(
        {
            "log_price": F.log(PRICE),
            "log_area": F.log(AREA),
            "lease_year_since_1990": plausible_lease_year(policy) - BASE_LEASE_YEAR,
            "floor": floor_number(),
        }
    )


def _impute_features(sales: DataFrame, policy: Policy) -> DataFrame:
    """Add the features, zero-filling and flagging missing numbers and mapping unknown flat models to ``unlisted``."""
    return _with_features(normalize_text(sales), policy).withColumns(
        {
            "no_lease_year": F.col("lease_year_since_1990").isNull().cast("double"),
            "lease_year_since_1990": F.coalesce("lease_year_since_1990", F.lit(0.0)),
            "no_floor": F.col("floor").isNull().cast("double"),
            "floor": F.coalesce("floor", F.lit(0.0)),
            "flat_model": F.when(
                is_in_code_list("flat_model", policy), F.col("flat_model")
            ).otherwise("unlisted"),
        }
    )


def _compute_location_premiums(residuals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute mean residuals per street (shrunk towards zero) and per building (shrunk towards the street premium)."""
    totals = stage(
        residuals.dropna()
        .groupBy(*BUILDING_KEY)
        .agg(F.sum("residual").alias("total"), F.count("*").alias("n"))
    )
    streets = totals.groupBy(*STREET_KEY).agg(
        (F.sum("total") / (F.sum("n") + SHRINKAGE_PRIOR_COUNT)).alias("street_premium")
    )
    premium = (F.col("total") + SHRINKAGE_PRIOR_COUNT * F.col("street_premium")) / (
        F.col("n") + SHRINKAGE_PRIOR_COUNT
    )
    return streets, attach(totals, streets, STREET_KEY).select(
        *BUILDING_KEY, premium.alias("building_premium")
    )


def _rebase_to_latest_year(model: AdditiveModel) -> AdditiveModel:
    effects = dict(model.effects)
    year_effects = effects.pop("sale_year", None)
    return replace(
        model,
        constant=model.constant
        + (year_effects[max(year_effects)] if year_effects else 0.0),
        effects=effects,
    )
