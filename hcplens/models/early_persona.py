"""Predict a new HCP's eventual persona from its first 90 days of activity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.measures import sanitize_amount, log_scale
from hcplens.models.linear import Models, fit_classifier, predict_class, load_or_train
from hcplens.operators.joins import hot_keys, lookup_join
from hcplens.operators.ordering import with_running_totals
from hcplens.plans.persona.rules import MIN_TENURE_DAYS, UNKNOWN
from hcplens.plans.persona.scorecard import score_market
from hcplens.plans.promotion.activity import (
    AMOUNTS,
    get_contributing_activity,
    sum_activity,
)
from hcplens.plans.timeline.bounds import SalesCalendar
from hcplens.sources.tables import Market, read_market
from hcplens.workspace import (
    materialise,
    materialise_as_table,
    new_run_dir,
    run_concurrently,
)

EARLY_DAYS = 90
NUM_FOLDS = 3

FEATURES = (
    *(f"early_{amount}" for amount in AMOUNTS),
    "early_open_rate",
    "early_call_rate",
    "early_attendee",
)

# Rates over such a short window can be extreme, so they are smoothed and capped at this value.
MAX_RATE = 1.5


def build_early_examples(market: Market) -> DataFrame:
    """Return the current persona and early features of each HCP that joined within the sales history.

    Established HCPs are assigned round-robin to ``NUM_FOLDS`` equal-sized folds, ordered by id hash.
    """
    joiners = materialise_as_table(
        score_market(market)
        .filter(F.col("join_date") >= SalesCalendar.of(market.sales).first)
        .withColumn("established", F.col("tenure_days") >= MIN_TENURE_DAYS)
        .select("hcp_id", "join_date", "persona", "established")
    )
    activity = get_contributing_activity(market)
    join_dates = joiners.select("hcp_id", "join_date")
    early_activity = lookup_join(
        activity, join_dates, ["hcp_id"], hot=hot_keys(activity, ["hcp_id"])
    ).filter(F.col("day") < F.date_add("join_date", EARLY_DAYS))
    examples = (
        joiners.join(sum_activity(early_activity, "hcp_id"), "hcp_id", "left")
        .fillna(0)
        .select(
            "hcp_id",
            "persona",
            "established",
            *(log_scale(amount).alias(f"early_{amount}") for amount in AMOUNTS),
            _smoothed_rate("opened", "delivered").alias("early_open_rate"),
            _smoothed_rate("actual_calls", "planned_calls").alias("early_call_rate"),
            F.signum("kol_rows").alias("early_attendee"),
            F.xxhash64("hcp_id").alias("lot"),
        )
    )
    numbered = with_running_totals(
        examples, {"turn": F.lit(1)}, ["lot", "hcp_id"], ["established"]
    )
    fold = F.when(F.col("established"), F.col("turn") % NUM_FOLDS)
    return materialise(numbered.withColumn("fold", fold))


def _smoothed_rate(actual_col: str, expected_col: str) -> Column:
    actual, expected = (
        sanitize_amount(F.greatest(amount, F.lit(0)))
        for amount in (actual_col, expected_col)
    )
    return F.least((actual + 0.5) / (expected + 1), F.lit(MAX_RATE))


def train_early_model(examples: DataFrame, held_out_fold: int | None = None) -> Models:
    """Train a classifier on the established HCPs, excluding ``held_out_fold`` if given."""
    training = examples.filter("established")
    if held_out_fold is not None:
        training = training.filter(F.col("fold") != held_out_fold)
    return fit_classifier(training, FEATURES, "persona")


def predict_personas(
    examples: DataFrame, models: Models, models_by_fold: dict[int, Models] | None = None
) -> DataFrame:
    """Predict each HCP's persona with the models for its fold, falling back to ``models``."""
    out_of_fold_predictions = [
        F.when(F.col("fold") == fold, predict_class(fold_models, UNKNOWN))
        for fold, fold_models in (models_by_fold or {}).items()
    ]
    predicted = F.coalesce(*out_of_fold_predictions, predict_class(models, UNKNOWN))
    return examples.select(
        "hcp_id", "persona", "established", predicted.alias("predicted_persona")
    )


def early_persona_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict personas for new HCPs, which the rules label Unknown for their first six months.

    When training, established HCPs get out-of-fold predictions, so their rows estimate the accuracy
    for new HCPs. With ``model_dir``, the saved model scores every HCP.
    """
    examples = build_early_examples(read_market(spark, data_dir))
    output_dir = output_dir or new_run_dir(spark, "early_persona_model")
    train = partial(train_early_model, examples)
    models, *models_by_fold = run_concurrently(
        spark,
        partial(load_or_train, spark, train, output_dir, model_dir),
        *(partial(train, fold) for fold in range(0 if model_dir else NUM_FOLDS)),
    )
    return predict_personas(examples, models, dict(enumerate(models_by_fold)))
