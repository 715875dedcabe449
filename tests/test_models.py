"""Tests for the models, using a dense least-squares reference fit and held-out sales."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from gatehouse.market.selection import filter_plausible_sales
from gatehouse.models.anomaly_scores import MIN_STDDEVS, score_anomalies
from gatehouse.models.flat_types import predict_flat_types, train_classifier
from gatehouse.models.least_squares import AdditiveModel
from gatehouse.models.prices import Valuer, fit_hedonic_model, compute_prediction_errors
from gatehouse.models.segments import FEATURES, segment_buildings
from gatehouse.queries import models
from gatehouse.queries.market_sql import PLAUSIBLE_SALES
from gatehouse.sources.tables import load_policy
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_column_by_id,
    make_price_overrides,
    read_rows,
    records,
    run_sql,
)


def test_hedonic_price_model(spark, data_dir):
    predicate = "lease_commence_date BETWEEN 1960 AND 2016 AND regexp_matches(storey_range, '^[0-9]{2}')"
    query = f"{PLAUSIBLE_SALES} WHERE record_id IN (SELECT record_id FROM resale_records WHERE {predicate})"
    sales_pdf = run_sql(query, data_dir).to_pandas()
    design_matrix = pd.get_dummies(
        sales_pdf[["town", "flat_type", "sale_year"]].astype(str), dtype=float
    ).assign(
        lease=sales_pdf.lease_commence_date,
        floor=sales_pdf.storey_range.str[:2].astype(int),
        area=np.log(sales_pdf.floor_area_sqm),
    )
    fitted_prices = np.exp(
        design_matrix
        @ np.linalg.lstsq(design_matrix, np.log(sales_pdf.resale_price))[0]
    )
    expected = zip(
        sales_pdf.record_id, fitted_prices, sales_pdf.resale_price / fitted_prices
    )
    assert_same_rows(models.hedonic_price_model(spark, data_dir), expected)


def test_fitted_values_are_exact_when_terms_are_collinear(spark, tmp_path):
    overrides = make_price_overrides(200_000.0, 800_000.0) + make_price_overrides(
        500_000.0, town="BEDOK", flat_type="5 ROOM", floor_area_sqm=120.0
    )
    model, fitted_df = fit_hedonic_model(
        filter_plausible_sales(records(spark, overrides))
    )
    assert collect_column_by_id(fitted_df, "expected_price") == pytest.approx(
        [400_000, 400_000, 500_000]
    )
    model.save(spark, str(tmp_path))
    assert AdditiveModel.load(spark, str(tmp_path)) == model


def test_price_prediction_outperforms_group_mean_baseline(spark, data_dir):
    sales_pdf = run_sql(PLAUSIBLE_SALES, data_dir).to_pandas()
    group_means = (
        sales_pdf[sales_pdf.sale_year < 2016]
        .groupby(["town", "flat_type"])
        .resale_price.mean()
        .rename("baseline")
    )
    holdout_pdf = sales_pdf[sales_pdf.sale_year == 2016].join(
        group_means, on=["town", "flat_type"]
    )
    predictions_pdf = models.price_prediction(spark, data_dir).toPandas()
    joined_pdf = holdout_pdf.merge(predictions_pdf, on=["record_id", "resale_price"])
    assert len(joined_pdf) == len(holdout_pdf) == len(predictions_pdf)
    median_errors = (
        joined_pdf[["predicted_price", "baseline"]]
        .div(joined_pdf.resale_price, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert median_errors.predicted_price < 0.85 * median_errors.baseline


def test_predictions_ignore_target_and_handle_unseen_values(spark):
    train_df = filter_plausible_sales(
        records(spark, make_price_overrides(200_000.0, 200_000.0))
    )
    null_features = dict.fromkeys(
        ["block", "street_name", "storey_range", "flat_model", "lease_commence_date"],
        None,
    )
    test_df = filter_plausible_sales(
        records(
            spark,
            [
                *make_price_overrides(100_000.0, 400_000.0),
                {**null_features, "town": "BEDOK"},
            ],
        )
    )
    predictions_df = Valuer.train(train_df).predict(test_df)
    low_price_pred, high_price_pred, unseen_pred = collect_column_by_id(
        predictions_df, "predicted_price"
    )
    assert (
        low_price_pred == high_price_pred == pytest.approx(200_000)
        and 0 < unseen_pred < math.inf
    )
    errors_df = compute_prediction_errors(
        predictions_df.where("record_id < 3"), train_df
    )
    assert_same_rows(errors_df, [("model", 0.75), ("baseline", 0.75)])


def test_flat_type_imputation(spark, data_dir):
    allowed_types = load_policy(spark, data_dir).flat_types
    expected = []
    for row in read_rows(data_dir, "resale_records"):
        flat_type = (row["flat_type"] or "").upper()
        if (
            flat_type not in allowed_types
            or not row["month"]
            or row["month"].year >= 2016
        ):
            expected.append(
                (row["record_id"], flat_type if flat_type in allowed_types else None)
            )
    predictions = models.flat_type_imputation(spark, data_dir).collect()
    assert_same_rows((row[:2] for row in predictions), expected)
    assert {row.predicted_type for row in predictions} <= set(allowed_types)
    assert (
        np.mean(
            [
                row.predicted_type == row.known_type
                for row in predictions
                if row.known_type
            ]
        )
        > 0.9
    )


def test_reloaded_classifier_handles_areas_in_square_feet(spark, tmp_path):
    area_by_type = {"3 ROOM": 65.0, "5 ROOM": 120.0}
    overrides = [
        {"flat_type": flat_type, "floor_area_sqm": area + i % 5}
        for flat_type, area in area_by_type.items()
        for i in range(50)
    ]
    train_classifier(records(spark, overrides)).save(str(tmp_path / "model"))
    unlabelled_df = records(
        spark,
        [{"flat_type": None, "floor_area_sqm": area} for area in (66.0, 121.0, 710.0)],
    )
    predictions_df = predict_flat_types(
        PipelineModel.load(str(tmp_path / "model")), unlabelled_df
    )
    assert collect_column_by_id(predictions_df, "predicted_type") == [
        "3 ROOM",
        "5 ROOM",
        "3 ROOM",
    ]


def test_classifier_defaults_to_first_allowed_type_without_labels(spark):
    unlabelled_df = records(spark, [{"flat_type": "4RM"}])
    assert collect_column_by_id(
        predict_flat_types(train_classifier(unlabelled_df), unlabelled_df),
        "predicted_type",
    ) == ["1 ROOM"]


def test_building_segments(spark, data_dir):
    segments_df = models.building_segments(spark, data_dir)
    query = f"""
        SELECT town, street_name, block, avg(floor_area_sqm) AS mean_area, avg(lease_commence_date) AS mean_lease_year,
               avg(ln(unit_price)) AS mean_log_unit_price
        FROM ({PLAUSIBLE_SALES})
        WHERE street_name IS NOT NULL AND block IS NOT NULL AND lease_commence_date BETWEEN 1960 AND 2016
        GROUP BY ALL"""
    assert_matches_sql(segments_df.drop("segment"), query, data_dir)

    buildings_pdf = segments_df.toPandas()
    scaled_features = buildings_pdf[list(FEATURES)].apply(
        lambda feature: (feature - feature.mean()) / feature.std()
    )
    centroids = scaled_features.groupby(buildings_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert (squared_distances.argmin(axis=1) == buildings_pdf.segment).mean() > 0.97
    assert (
        squared_distances[np.arange(len(scaled_features)), buildings_pdf.segment].sum()
        < 0.4 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "lease", [1979.0, 2000.0], ids=["one trait constant", "all traits varying"]
)
def test_fewer_buildings_than_segments(spark, lease):
    overrides = [
        {"block": "1"},
        {"block": "2"},
        {"block": "3", "floor_area_sqm": 120.0, "lease_commence_date": lease},
    ]
    segments = {
        row.block: row.segment
        for row in segment_buildings(
            filter_plausible_sales(records(spark, overrides))
        ).collect()
    }
    assert segments["1"] == segments["2"] != segments["3"]


def test_every_record_gets_a_finite_anomaly_score(spark, data_dir):
    scores_pdf = models.learned_anomaly_scores(spark, data_dir).toPandas()
    assert sorted(scores_pdf.record_id) == sorted(
        row["record_id"] for row in read_rows(data_dir, "resale_records")
    )
    assert (
        np.isfinite(scores_pdf.anomaly_score).all()
        and scores_pdf.anomaly_score.median() < 3
    )


def test_anomaly_scores_are_consistent_across_many_flat_types(spark):
    overrides = [
        override
        for i in range(101)
        for override in make_price_overrides(2e5, 2.2e5, 2.6e5, flat_type=f"TYPE {i}")
    ]
    scores = collect_column_by_id(
        score_anomalies(records(spark, overrides)), "anomaly_score"
    )
    assert scores == pytest.approx(scores[:3] * 101) and max(scores) < 2


def test_rare_typo_stays_anomalous_when_dataset_is_replicated(spark):
    overrides = [
        {"flat_type": "3RM"},
        *make_price_overrides(*[2e5, 2.3e5, 2.6e5] * 100),
    ]
    base_scores, replicated_scores = (
        collect_column_by_id(
            score_anomalies(records(spark, overrides * copies)), "anomaly_score"
        )
        for copies in (1, 100)
    )
    assert replicated_scores == pytest.approx(base_scores * 100) and base_scores[
        0
    ] > 2 * max(base_scores[1:])


def test_anomaly_score_equals_mahalanobis_distance(spark):
    rng = np.random.default_rng(0)
    area = rng.uniform(60, 80, 50)
    storey = rng.integers(10, 20, 50)
    lease = rng.uniform(1970, 2000, 50)
    price = area * (3000 + 50 * storey + 20 * (lease - 1970))
    columns = ("resale_price", "floor_area_sqm", "storey_range", "lease_commence_date")
    overrides = [
        dict(zip(columns, sale)) for sale in zip(price, area, map(str, storey), lease)
    ]
    features = np.c_[np.log(price), np.log(area), storey, lease]
    features -= features.mean(axis=0)
    precision_matrix = np.linalg.inv(
        np.cov(features.T, bias=True) + np.diag(np.square(list(MIN_STDDEVS.values())))
    )
    expected = np.sqrt((features @ precision_matrix * features).sum(axis=1))
    assert collect_column_by_id(
        score_anomalies(records(spark, overrides)), "anomaly_score"
    ) == pytest.approx(expected)


def test_injected_anomalies_score_highest_and_report_main_factor(spark):
    rng = random.Random(0)
    areas = [rng.uniform(55, 85) for _ in range(400)]
    inliers = [
        {"floor_area_sqm": area, "resale_price": area * rng.gauss(4000, 60)}
        for area in areas
    ]
    anomalies = [
        ({"resale_price": 2_680_000.0}, {"price"}),
        ({"floor_area_sqm": 721.0, "resale_price": 268_000.0}, {"area"}),
        ({"lease_commence_date": 79.0}, {"lease"}),
        ({"storey_range": "49 TO 51"}, {"storey"}),
        ({"flat_type": "3RM", "resale_price": 268_000.0}, {"flat_type"}),
        ({"resale_price": -1.0}, {"price"}),
        ({"floor_area_sqm": 56.0, "resale_price": 335_000.0}, {"price", "area"}),
    ]
    scored_df = score_anomalies(
        records(spark, [override for override, _ in anomalies] + inliers)
    )
    scores = collect_column_by_id(scored_df, "anomaly_score")
    assert min(scores[: len(anomalies)]) > max(scores[len(anomalies) :])
    assert all(
        factor in expected_factors
        for factor, (_, expected_factors) in zip(
            collect_column_by_id(scored_df, "main_factor"), anomalies
        )
    )
