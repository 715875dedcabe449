"""Train, save and apply the models. Supervised models are evaluated on a holdout set of the period's last year."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.models.anomaly_scores import score_anomalies
from gatehouse.models.flat_types import (
    compute_accuracy,
    known_type,
    predict_flat_types,
    train_classifier,
)
from gatehouse.models.prices import Valuer, fit_hedonic_model, compute_prediction_errors
from gatehouse.models.segments import segment_buildings, compute_segment_centroids
from gatehouse.policy import Policy
from gatehouse.runtime.scratch import new_unique_path, stage
from gatehouse.schema import PRICE
from gatehouse.sources.tables import load_plausible_sales, load_policy, load_records

log = logging.getLogger(__name__)


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a hedonic price model, save its coefficients, and compare each actual price with the expected price."""
    policy = load_policy(spark, data_dir)
    model, predictions = fit_hedonic_model(
        load_plausible_sales(spark, data_dir, policy), policy
    )
    model.save(spark, new_unique_path(spark, "hedonic_coefficients"))
    return predictions.select("record_id", "expected_price", "price_ratio")


def price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the final year's prices with a model trained on earlier years, saving the model and error metrics."""
    policy = load_policy(spark, data_dir)
    sales = load_plausible_sales(spark, data_dir, policy)
    train_df = sales.filter(_is_training_row(policy))
    holdout_df = sales.filter(~_is_training_row(policy))
    model_dir = new_unique_path(spark, "price_model")
    Valuer.train(train_df, policy).save(model_dir)

    predictions = Valuer.load(spark, model_dir, policy).predict(holdout_df)
    predictions = stage(
        predictions.select("record_id", "town", "flat_type", PRICE, "predicted_price")
    )
    _report_metrics(
        compute_prediction_errors(predictions, train_df), f"{model_dir}/errors"
    )
    return predictions.drop("town", "flat_type")


def flat_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a flat type for every record outside the training set, saving the model and its accuracy."""
    policy = load_policy(spark, data_dir)
    records = load_records(spark, data_dir)
    in_training_set = _is_training_row(policy) & known_type(policy).isNotNull()
    model_dir = new_unique_path(spark, "flat_type_model")
    model = train_classifier(records.filter(in_training_set), policy)
    model.save(f"{model_dir}/model")

    predictions = predict_flat_types(model, records.filter(~in_training_set), policy)
    _report_metrics(compute_accuracy(predictions), f"{model_dir}/accuracy")
    return predictions.select("record_id", "known_type", "predicted_type")


def building_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buildings into eight market segments and save the segment centroids."""
    policy = load_policy(spark, data_dir)
    segmented = segment_buildings(load_plausible_sales(spark, data_dir, policy), policy)
    compute_segment_centroids(segmented).write.parquet(
        new_unique_path(spark, "segment_centres")
    )
    return segmented


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's anomaly score across price, area, type, storey and lease, with the main contributor."""
    return score_anomalies(load_records(spark, data_dir))


def _is_training_row(policy: Policy) -> Column:
    return F.col("month").isNotNull() & (
        F.col("month") < policy.last_day.replace(month=1, day=1)
    )


def _report_metrics(metrics: DataFrame, path: str) -> None:
    """Write a model's evaluation metrics to Parquet and log them. Assumes they are small enough to collect."""
    metrics.write.parquet(path)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s: %s",
            path,
            [row.asDict() for row in metrics.sparkSession.read.parquet(path).collect()],
        )
