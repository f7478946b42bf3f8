"""Linear models trained with MLlib, stored as weight tables and applied as column expressions."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.linear import dot
from hcplens.sources.sinks import write_parquet
from hcplens.sources.tables import create_small_dataframe

_SCHEMA = (
    "outcome string, intercept double, features array<string>, weights array<double>"
)

# Minimal regularisation to keep the weights finite under perfect separation or collinearity.
_LOGISTIC_PARAMS = {"regParam": 1e-3, "tol": 1e-4, "maxIter": 50}
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        return dot(map(F.col, self.weights), self.weights.values()) + self.intercept

    def probability(self) -> Column:
        """Convert the score from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.score()))


# Models keyed by outcome: one entry for a regression, one per class for a classifier.
Models = dict[str, LinearModel]


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble the given columns into an MLlib ``features`` vector."""
    return array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
        "features"
    )


def _from_mllib(model: Model, feature_cols: Sequence[str]) -> LinearModel:
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(feature_cols, weights)))


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a logistic regression on the boolean ``label_col``.

    If either class is missing, return an intercept-only model with the smoothed log-odds.
    """
    positives, negatives = df.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    if not (positives and negatives):
        return LinearModel(math.log((positives + 1) / (negatives + 1)))
    model = LogisticRegression(family="binomial", **_LOGISTIC_PARAMS).fit(
        df.select(
            feature_vector(feature_cols), F.col(label_col).cast("double").alias("label")
        )
    )
    return _from_mllib(model, feature_cols)


def fit_classifier(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Models:
    """Fit a multinomial logistic regression on the low-cardinality string ``label_col``."""
    classes = sorted(row[0] for row in df.select(label_col).distinct().collect())
    if len(classes) < 2:
        return {name: LinearModel() for name in classes}
    class_index = F.array_position(F.lit(classes), F.col(label_col)) - 1.0
    model = LogisticRegression(family="multinomial", **_LOGISTIC_PARAMS).fit(
        df.select(feature_vector(feature_cols), class_index.alias("label"))
    )
    intercepts = model.interceptVector.toArray().tolist()
    weights = model.coefficientMatrix.toArray().tolist()
    return {
        name: LinearModel(intercepts[index], dict(zip(feature_cols, weights[index])))
        for index, name in enumerate(classes)
    }


def predict_class(models: Models, default: str) -> Column:
    """Return the class with the highest score, or ``default`` if there are no classes."""
    if not models:
        return F.lit(default)
    class_scores = (
        F.struct(model.score().alias("score"), F.lit(name).alias("name"))
        for name, model in models.items()
    )
    return F.array_max(F.array(*class_scores))["name"]


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, weight: Column
) -> LinearModel:
    """Fit weighted least squares in one pass over ``df``, which must not be empty."""
    model = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    ).fit(
        df.select(
            feature_vector(feature_cols),
            F.col(label_col).alias("label"),
            weight.alias("weight"),
        )
    )
    return _from_mllib(model, feature_cols)


def save_models(spark: SparkSession, models: Models, path: str) -> None:
    """Write the model weights to ``path``, overwriting any existing table."""
    rows = [
        (outcome, model.intercept, list(model.weights), list(model.weights.values()))
        for outcome, model in models.items()
    ]
    write_parquet(create_small_dataframe(spark, rows, _SCHEMA), path)


def load_models(spark: SparkSession, path: str) -> Models:
    """Load models written by `save_models`."""
    return {
        row.outcome: LinearModel(row.intercept, dict(zip(row.features, row.weights)))
        for row in spark.read.schema(_SCHEMA).parquet(path).collect()
    }


def load_or_train(
    spark: SparkSession,
    train: Callable[[], Models],
    output_dir: str,
    model_dir: str | None,
) -> Models:
    """Load models from ``model_dir`` if given, else train and save to ``<output_dir>/model``."""
    if model_dir:
        return load_models(spark, model_dir)
    models = train()
    save_models(spark, models, f"{output_dir}/model")
    return models
