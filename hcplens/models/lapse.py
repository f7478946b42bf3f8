"""Lapse risk model: predict which buyers will not purchase our brand in the next 13 weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.dates import date_literal
from hcplens.functions.measures import log_scale
from hcplens.models.linear import Models, fit_logistic, load_or_train
from hcplens.models.periods import (
    PERIOD_DAYS,
    holdout_cutoff,
    aggregate_by_period,
    sum_over_periods,
    with_training_copy,
)
from hcplens.plans.promotion.activity import get_sales_and_contacts
from hcplens.sources.tables import Market, read_market
from hcplens.workspace import materialise, new_run_dir

# An HCP counts as a buyer if it made a purchase in periods 0 to 3 (the last 364 days).
LAST_YEAR_PERIODS = (0, 3)

# Summed features, as feature name -> (source column, first period, last period).
TOTALS = {
    "recent_purchases": ("purchases", 0, 0),
    "earlier_purchases": ("purchases", 1, 1),
    "old_purchases": ("purchases", 2, 3),
    "recent_sales_rows": ("sales_rows", 0, 0),
    "year_sales_rows": ("sales_rows", *LAST_YEAR_PERIODS),
    "recent_calls": ("actual_calls", 0, 0),
    "recent_opens": ("opened", 0, 0),
    "year_events": ("kol_rows", *LAST_YEAR_PERIODS),
}
FEATURES = ("days_since_purchase", *TOTALS)


def build_lapse_examples(market: Market, cutoff: date | None) -> DataFrame:
    """Build features and labels per buyer as of ``cutoff``, and one period earlier for training."""
    lookback_start = F.date_sub(
        date_literal(cutoff), (LAST_YEAR_PERIODS[1] + 2) * PERIOD_DAYS
    )
    activity = get_sales_and_contacts(market).filter(F.col("day") > lookback_start)
    days_since_purchase = F.min(F.when(F.col("period") >= 0, F.col("purchase_age")))
    return materialise(
        with_training_copy(aggregate_by_period(activity, cutoff))
        .groupBy("hcp_id", "is_training")
        .agg(
            log_scale(days_since_purchase).alias("days_since_purchase"),
            *(
                log_scale(sum_over_periods(*spec)).alias(name)
                for name, spec in TOTALS.items()
            ),
            (sum_over_periods("purchases", *LAST_YEAR_PERIODS) > 0).alias("is_buyer"),
            (sum_over_periods("purchases", -1) == 0).alias("lapsed"),
        )
        .filter("is_buyer")
    )


def train_lapse_model(examples: DataFrame) -> Models:
    """Fit a logistic regression on the recency and frequency of purchases and contacts."""
    return {"lapsed": fit_logistic(examples.filter("is_training"), FEATURES, "lapsed")}


def predict_lapses(examples: DataFrame, models: Models) -> DataFrame:
    """Return each buyer's probability of lapsing after the cutoff and the outcome so far."""
    return examples.filter("NOT is_training").select(
        "hcp_id", models["lapsed"].probability().alias("lapse_probability"), "lapsed"
    )


def lapse_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Score each buyer's lapse risk, which gives an earlier warning than the At Risk persona.

    By default the latest 13 weeks are held out, so predictions can be evaluated against ``lapsed``.
    To forecast, pass the latest sales date as ``cutoff``.
    """
    market = read_market(spark, data_dir)
    examples = build_lapse_examples(market, cutoff or holdout_cutoff(market.sales))
    output_dir = output_dir or new_run_dir(spark, "lapse_risk_model")
    models = load_or_train(
        spark, lambda: train_lapse_model(examples), output_dir, model_dir
    )
    return predict_lapses(examples, models)
