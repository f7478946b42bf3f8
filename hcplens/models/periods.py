"""Aggregate activity into 13-week periods relative to a cutoff, as input to the sales models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null, sum_columns, total
from hcplens.functions.dates import date_literal
from hcplens.plans.promotion.activity import AMOUNTS
from hcplens.plans.timeline.bounds import SalesCalendar
from hcplens.sources.schemas import SALES

PERIOD_DAYS = 91


def holdout_cutoff(sales: DataFrame) -> date | None:
    """Return the latest sales date minus one period, holding out that period for evaluation."""
    latest_date = SalesCalendar.of(sales).max_week
    return latest_date - timedelta(PERIOD_DAYS) if latest_date else None


def aggregate_by_period(activity: DataFrame, cutoff: date | None) -> DataFrame:
    """Aggregate the amounts from `union_activity_feeds` by HCP and period.

    Period 0 ends on ``cutoff``, period 1 precedes it and period -1 follows it. ``purchase_age`` is
    the number of days from the period's last purchase to the cutoff.
    """
    is_purchase = F.col("our_sales") > 0
    return (
        activity.withColumn("age", F.datediff(date_literal(cutoff), "day"))
        .filter(all_not_null("age"))
        .groupBy(
            "hcp_id", F.floor(F.col("age") / PERIOD_DAYS).cast("int").alias("period")
        )
        .agg(
            *sum_columns(AMOUNTS),
            F.count_if(F.col("feed") == SALES.label).alias("sales_rows"),
            F.count_if(is_purchase).alias("purchases"),
            F.min(F.when(is_purchase, F.col("age"))).alias("purchase_age"),
        )
    )


def with_training_copy(periods: DataFrame) -> DataFrame:
    """Add a copy of ``periods``, flagged ``is_training``, with the cutoff one period earlier.

    In the training copy, period -1 is the last period before the real cutoff. This lets a model
    learn to predict period -1 without leaking data from after the cutoff.
    """
    period_offset = F.col("is_training").cast("int")
    return (
        periods.withColumn("is_training", F.explode(F.lit([False, True])))
        .withColumn("period", F.col("period") - period_offset)
        .withColumn("purchase_age", F.col("purchase_age") - period_offset * PERIOD_DAYS)
        .filter("period >= -1")
    )


def sum_over_periods(amount_col: str, start: int, end: int | None = None) -> Column:
    """Sum ``amount_col`` over period ``start``, or over periods ``start`` to ``end`` inclusive."""
    return total(
        amount_col, where=F.col("period").between(start, start if end is None else end)
    )
