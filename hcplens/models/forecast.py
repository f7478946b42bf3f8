"""Forecast each HCP's sales of our brand over the next 13 weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.measures import round_to_cents, sanitize_amount
from hcplens.models.linear import LinearModel, Models, fit_least_squares, load_or_train
from hcplens.models.periods import (
    holdout_cutoff,
    aggregate_by_period,
    sum_over_periods,
    with_training_copy,
)
from hcplens.plans.promotion.activity import union_activity_feeds
from hcplens.sources.schemas import SALES
from hcplens.sources.tables import read_table
from hcplens.workspace import materialise, new_run_dir

FEATURES = ("previous_sales", "earlier_sales", "old_sales", "sales_before_pause")
REWEIGHTING_PASSES = 4

# Errors are floored at this fraction of the mean absolute outcome to keep the weights finite.
ERROR_FLOOR = 0.1

_NAIVE_FORECAST_MODEL = LinearModel(weights={"previous_sales": 1.0})


def build_forecast_examples(sales: DataFrame, cutoff: date | None) -> DataFrame:
    """Build the features and ``outcome`` of each known HCP at ``cutoff`` and one period earlier.

    These are cleaned with `sanitize_amount`, while ``sold_before`` and ``sold_after`` are raw sums.
    """
    # Older sales are much less predictive for a lapsed HCP, so they get a separate coefficient.
    is_buying = sum_over_periods("purchases", 0) > 0
    model_columns = {
        "previous_sales": sum_over_periods("our_sales", 0),
        "earlier_sales": F.when(is_buying, sum_over_periods("our_sales", 1)),
        "old_sales": F.when(is_buying, sum_over_periods("our_sales", 2, 3)),
        "sales_before_pause": F.when(~is_buying, sum_over_periods("our_sales", 1, 3)),
        "outcome": sum_over_periods("our_sales", -1),
    }
    return materialise(
        with_training_copy(aggregate_by_period(union_activity_feeds(sales), cutoff))
        .groupBy("hcp_id", "is_training")
        .agg(
            *(
                sanitize_amount(amount).alias(name)
                for name, amount in model_columns.items()
            ),
            sum_over_periods("our_sales", 0).alias("sold_before"),
            sum_over_periods("our_sales", -1).alias("sold_after"),
            (F.max("period") >= 0).alias("is_known"),
        )
        .filter("is_known")
    )


def train_forecast(examples: DataFrame) -> Models:
    """Fit a least absolute deviations regression on past periods, for robustness to sales spikes.

    Uses iteratively reweighted least squares (IRLS): each row is weighted by the inverse of its
    error in the previous pass. With no sales to train on, the forecast repeats the last period.
    """
    training = examples.filter("is_training")
    model = _NAIVE_FORECAST_MODEL
    mean_abs_outcome = training.agg(F.avg(F.abs("outcome"))).first()[0]
    for _ in range(REWEIGHTING_PASSES if mean_abs_outcome else 0):
        error = F.abs(F.col("outcome") - model.score())
        weight = 1 / F.greatest(error, F.lit(ERROR_FLOOR * mean_abs_outcome))
        model = fit_least_squares(training, FEATURES, "outcome", weight)
    return {"sales": model}


def predict_sales(examples: DataFrame, models: Models) -> DataFrame:
    """Return the forecast along with actual sales in the periods before and after the cutoff."""
    return examples.filter("NOT is_training").select(
        "hcp_id",
        round_to_cents(F.greatest(models["sales"].score(), F.lit(0.0))).alias(
            "forecast_sales"
        ),
        round_to_cents("sold_after").alias("actual_sales"),
        round_to_cents("sold_before").alias("previous_sales"),
    )


def sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Forecast 13 weeks of sales per HCP, for target setting and territory planning.

    By default the latest 13 weeks are held out, so the forecast can be backtested against
    ``actual_sales``. To forecast future sales, pass the latest sales date as ``cutoff``.
    """
    sales = read_table(spark, data_dir, SALES)
    examples = build_forecast_examples(sales, cutoff or holdout_cutoff(sales))
    output_dir = output_dir or new_run_dir(spark, "sales_forecast")
    models = load_or_train(
        spark, lambda: train_forecast(examples), output_dir, model_dir
    )
    return predict_sales(examples, models)
