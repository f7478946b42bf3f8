"""Estimate the incremental sales from one additional call, per HCP.

Large buyers get more calls, so a cross-sectional comparison would attribute their baseline sales to
calls. Instead, a panel regression with HCP and period fixed effects is fitted on the 13-week periods
in the latest two thirds of history, controlling for planned calls, email opens and KOL events. The
effect of a call may vary with the HCP's baseline features, computed from all history before those
periods.

This is an observational estimate. It is causal if deviations from the call plan are not driven by
unobserved changes in the HCP's demand; validate it against a control group before a large change.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.dates import date_literal
from hcplens.functions.labels import is_active, is_opened
from hcplens.functions.linear import dot
from hcplens.functions.measures import sanitize_amount
from hcplens.models.periods import PERIOD_DAYS, aggregate_by_period
from hcplens.operators.panel import PanelFit, fit_panel
from hcplens.plans.promotion.activity import union_activity_feeds
from hcplens.plans.roster.canonical import build_canonical_roster, has_joined_by
from hcplens.plans.timeline.bounds import SalesCalendar
from hcplens.sources.tables import Market, read_market
from hcplens.workspace import materialise

# Baseline features mapped to their source columns. The effect of a call is linear in these.
# They are scaled to between 0 and 1, with an average HCP at 0.5, so that one very large account can
# neither dominate the fit nor get an effect extrapolated far beyond the observed range.
BASELINES = {
    "usual_sales": "our_sales",
    "usual_calls": "actual_calls",
    "usual_opens": "opened",
}
CONTROLS = ("planned_calls", "opened", "kol_rows")


def estimate_call_uplift(market: Market) -> DataFrame:
    """Estimate each HCP's sales uplift from one more call next period, with its standard error.

    Both are null if the history is too short or calls vary too little to identify the effect.
    """
    calendar = SalesCalendar.of(market.sales)
    total_periods = math.ceil(calendar.weeks * 7 / PERIOD_DAYS)
    baseline_periods = max(total_periods // 3, 1)
    panel_periods = max(total_periods - baseline_periods, 1)
    panel_start = F.date_sub(
        date_literal(calendar.last_day), panel_periods * PERIOD_DAYS - 1
    )

    opens = market.email.filter(is_opened())
    activity = union_activity_feeds(market.sales, opens, market.calls, market.kol)
    amounts = (
        sanitize_amount(F.col(x)).alias(x)
        for x in ("our_sales", "actual_calls", *CONTROLS)
    )
    periods = materialise(
        aggregate_by_period(activity, calendar.last_day).select(
            "hcp_id", "period", *amounts
        )
    )

    hcps = build_canonical_roster(market.roster)
    # Exclude joiners and leavers: their calls and sales start or stop together, confounding the fit.
    panel_hcps = hcps.filter(is_active() & has_joined_by(panel_start)).select("hcp_id")
    training_hcps = _with_baseline(
        panel_hcps, periods.filter(F.col("period") >= panel_periods)
    )
    recent_periods = periods.filter(F.col("period").between(0, baseline_periods - 1))
    scoring_hcps = _with_baseline(hcps.select("hcp_id", "status"), recent_periods)
    return _with_effect(
        scoring_hcps, _fit_effect(training_hcps, periods, panel_periods)
    )


def _moderators() -> list[Column]:
    return [F.lit(1.0), *map(F.col, BASELINES)]


def _with_baseline(hcps: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the `BASELINES` features, computed from ``periods``."""
    totals = periods.groupBy("hcp_id").agg(
        *(
            F.greatest(F.sum(amount), F.lit(0.0)).alias(name)
            for name, amount in BASELINES.items()
        )
    )
    averages = totals.agg(*map(F.avg, BASELINES)).first()
    scaled = {
        name: F.try_divide(name, F.col(name) + (average or 0.0))
        for name, average in zip(BASELINES, averages)
    }
    return hcps.join(totals.withColumns(scaled), "hcp_id", "left").fillna(0.0)


def _fit_effect(hcps: DataFrame, periods: DataFrame, panel_periods: int) -> PanelFit:
    treatments = {
        f"treatment_{index}": F.col("actual_calls") * moderator
        for index, moderator in enumerate(_moderators())
    }
    panel = (
        hcps.withColumn(
            "period", F.explode(F.sequence(F.lit(0), F.lit(panel_periods - 1)))
        )
        .join(periods, ["hcp_id", "period"], "left")
        .fillna(0)
        .withColumns(treatments)
    )
    # Down-weight larger buyers because their sales have higher variance.
    weight = 1 - F.col("usual_sales")
    return fit_panel(
        panel, "hcp_id", "period", "our_sales", [*treatments, *CONTROLS], weight
    )


def _with_effect(hcps: DataFrame, fit: PanelFit) -> DataFrame:
    moderators = _moderators()
    treatments = slice(len(moderators))
    covariance = fit.covariance[treatments, treatments].tolist()
    effect = dot(moderators, fit.coefficients[treatments].tolist())
    variance = dot(moderators, (dot(moderators, row) for row in covariance))
    is_identifiable = F.lit(bool(fit.varies[0]))
    return hcps.withColumns(
        {
            "uplift_per_call": F.when(is_identifiable, effect),
            "standard_error": F.when(
                is_identifiable, F.sqrt(F.greatest(variance, F.lit(0)))
            ),
        }
    )


def call_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each HCP's uplift per additional call, to guide next quarter's call allocation."""
    return estimate_call_uplift(read_market(spark, data_dir))
