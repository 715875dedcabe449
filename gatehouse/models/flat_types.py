"""Predict a sale's flat type from its other fields."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.rules import is_in_code_list
from gatehouse.functions.text import normalize_string
from gatehouse.policy import DEFAULT_POLICY, Policy
from gatehouse.runtime.scratch import stage_and_measure
from gatehouse.schema import AREA, PRICE, SQUARE_FEET_PER_METRE

FEATURES = ["whole_area", "price_band", "model_number"]
MAX_TREE_DEPTH = 7
AREA_SPLITS = 256
MIN_LEAF_FRACTION = 0.0005


def known_type(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the upper-cased flat type if it is in the code list, otherwise null."""
    return F.when(is_in_code_list("flat_type", policy), F.upper("flat_type"))


def train_classifier(
    sales: DataFrame, policy: Policy = DEFAULT_POLICY
) -> PipelineModel:
    """Fit a decision tree to the sales whose flat type is in the code list.

    The features are binned, so the sales aggregate to a bounded number of weighted examples and
    training does not rescan the full table. If there are no labelled sales, the model always
    predicts the first flat type in the code list.
    """
    label = F.array_position(F.lit(list(policy.flat_types)), known_type(policy)) - 1
    examples = (
        _with_features(sales, policy)
        .groupBy(label.cast("double").alias("label"), *FEATURES)
        .count()
        .dropna()
    )
    examples, example_count, _ = stage_and_measure(examples)
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_type",
        labels=list(policy.flat_types),
    )
    if not example_count:
        return PipelineModel(
            [
                SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__"),
                label_decoder,
            ]
        )
    tree = DecisionTreeClassifier(
        weightCol="count",
        maxDepth=MAX_TREE_DEPTH,
        maxBins=AREA_SPLITS,
        minWeightFractionPerNode=MIN_LEAF_FRACTION,
        seed=0,
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            tree,
            label_decoder,
        ]
    ).fit(examples)


def predict_flat_types(
    model: PipelineModel, sales: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``known_type`` and ``predicted_type``. Predictions ignore ``flat_type`` and are always in the code list."""
    predictions = model.transform(_with_features(sales, policy))
    return predictions.select(
        *sales.columns, known_type(policy).alias("known_type"), "predicted_type"
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of ``labelled_records`` and the prediction ``accuracy`` on them."""
    is_correct = (F.col("predicted_type") == F.col("known_type")).cast("double")
    return predictions.agg(
        F.count("known_type").alias("labelled_records"),
        F.avg(is_correct).alias("accuracy"),
    )


def _with_features(sales: DataFrame, policy: Policy) -> DataFrame:
    """Add the features, using 0 for missing or invalid values. Areas above the maximum are treated as square feet."""
    area = F.when(
        F.col(AREA) > policy.max_area, F.col(AREA) / SQUARE_FEET_PER_METRE
    ).otherwise(F.col(AREA))
    features = {
        "whole_area": F.when(
            area.between(policy.min_area, policy.max_area), F.rint(area)
        ),
        "price_band": F.when(
            F.col(PRICE) > policy.price_floor, F.rint(F.log(PRICE) * 10)
        ),
        "model_number": F.array_position(
            F.lit(list(policy.flat_models)), normalize_string("flat_model")
        ),
    }
    return sales.withColumns(
        {
            name: F.coalesce(value.cast("double"), F.lit(0.0))
            for name, value in features.items()
        }
    )
