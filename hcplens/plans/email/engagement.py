"""Email engagement per recipient: opens as a percentage of deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import any_row, all_not_null, total
from hcplens.functions.labels import is_delivered, is_opened, is_sent
from hcplens.functions.measures import attainment
from hcplens.plans.email.events import MAIL_KEY, deduplicate_events
from hcplens.plans.timeline.bounds import ACTIVITY_MONTHS, Lookback
from hcplens.sources.schemas import EMAIL, KOL, SALES
from hcplens.sources.tables import read_table, read_tables


def _funnel_step_conditions() -> dict[str, Column]:
    return {"sent": is_sent(), "delivered": is_delivered(), "opened": is_opened()}


def _filter_events_in_window(email: DataFrame, lookback: Lookback) -> DataFrame:
    return email.filter(
        all_not_null("hcp_id") & lookback.covers("event_date", ACTIVITY_MONTHS)
    )


def count_events_by_status(email: DataFrame, lookback: Lookback) -> DataFrame:
    """Count sent, delivered and opened events per recipient with any event in the window."""
    counts = (
        F.count_if(condition).alias(step)
        for step, condition in _funnel_step_conditions().items()
    )
    return _filter_events_in_window(email, lookback).groupBy("hcp_id").agg(*counts)


def build_email_features(email: DataFrame, lookback: Lookback) -> DataFrame:
    """Compute status counts, engagement score and all-time last open in one scan of the log.

    Counts are defined as in `count_events_by_status`. The score can exceed 100 if a recipient
    reopens emails, and is null for recipients with no events in the lookback window.
    """
    steps = _funnel_step_conditions()
    in_window = lookback.covers("event_date", ACTIVITY_MONTHS)
    score = F.when(F.col("was_mailed"), attainment("opened", "delivered"))
    return (
        email.filter(all_not_null("hcp_id") & (in_window | is_opened()))
        .filter(lookback.has_reached("event_date"))
        .groupBy("hcp_id")
        .agg(
            *(
                F.count_if(in_window & condition).alias(step)
                for step, condition in steps.items()
            ),
            F.max(F.when(is_opened(), F.col("event_date"))).alias("last_email_open"),
            any_row(in_window).alias("was_mailed"),
        )
        .select(
            "hcp_id", *steps, score.alias("email_engagement_score"), "last_email_open"
        )
    )


def compute_deduplicated_engagement(email: DataFrame, lookback: Lookback) -> DataFrame:
    """Compute engagement scores from raw rows, distinct events and distinct emails."""
    # Unscored events only keep their recipient in the output. Null out their other columns so they
    # collapse to one row before the shuffle.
    is_scored = is_opened() | is_delivered()
    detail_cols = [column for column in EMAIL.columns if column != "hcp_id"]
    events = _filter_events_in_window(email, lookback).withColumns(
        {column: F.when(is_scored, F.col(column)) for column in detail_cols}
    )
    status_counts = (
        deduplicate_events(events)
        .groupBy(*MAIL_KEY, "activity_status")
        .agg(F.sum("copies").alias("raw"), F.count("*").alias("distinct_event"))
        .withColumn("per_mail", F.lit(1))
    )
    grains = ("raw", "distinct_event", "per_mail")
    totals = status_counts.groupBy("hcp_id").agg(
        *(total(grain, where=is_opened()).alias(f"{grain}_opened") for grain in grains),
        *(
            total(grain, where=is_delivered()).alias(f"{grain}_delivered")
            for grain in grains
        ),
    )
    scores = (
        attainment(f"{grain}_opened", f"{grain}_delivered").alias(f"{grain}_score")
        for grain in grains
    )
    return totals.select("hcp_id", *scores)


def _read_email(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Lookback]:
    email, sales, kol = read_tables(spark, data_dir, EMAIL, SALES, KOL)
    return email, Lookback.of(sales, kol)


def email_status_pivot_24m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 24-month sent, delivered and opened counts per recipient, pivoted by status."""
    return count_events_by_status(*_read_email(spark, data_dir))


def email_engagement_24m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 24-month counts, engagement score and last open for HCPs emailed in that period."""
    return build_email_features(*_read_email(spark, data_dir)).filter(
        all_not_null("email_engagement_score")
    )


def email_engagement_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement scores with and without duplicate events and repeat opens."""
    return compute_deduplicated_engagement(*_read_email(spark, data_dir))


def email_last_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipient's latest open timestamp, with no lookback limit."""
    opens = read_table(spark, data_dir, EMAIL).filter(
        all_not_null("hcp_id") & is_opened()
    )
    return opens.groupBy("hcp_id").agg(F.max("event_date").alias("last_email_open"))
