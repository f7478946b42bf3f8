"""Reports aggregated per email, so duplicate events and repeat opens do not affect the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import any_row, all_not_null
from hcplens.functions.labels import is_delivered, is_opened, is_sent
from hcplens.operators.ordering import with_running_totals
from hcplens.plans.email.events import MAIL_KEY
from hcplens.sources.schemas import EMAIL
from hcplens.sources.tables import read_table

LATENCY_PERCENTILES = (50, 90, 99)

# Accuracy for percentile_approx; the relative rank error is 1 / LATENCY_ACCURACY.
LATENCY_ACCURACY = 1000


def first_event_time(condition: Column) -> Column:
    """Return an aggregate expression for the earliest ``event_date`` matching ``condition``."""
    return F.min(F.when(condition, F.col("event_date")))


def mail_summaries(email: DataFrame) -> DataFrame:
    """Return one row per email with its campaign, and a flag and first timestamp per funnel step.

    The aggregates are insensitive to event order and duplicates, so this also works on a stream.
    """
    steps = {"sent": is_sent(), "delivered": is_delivered(), "opened": is_opened()}
    return (
        email.filter(all_not_null(*MAIL_KEY))
        .groupBy(*MAIL_KEY)
        .agg(
            F.min("campaign_id").alias("campaign_id"),
            *(any_row(condition).alias(step) for step, condition in steps.items()),
            *(
                first_event_time(condition).alias(f"{step}_at")
                for step, condition in steps.items()
            ),
        )
    )


def compute_campaign_funnel(summaries: DataFrame) -> DataFrame:
    """Compute sent, delivered and opened email counts and the open rate per campaign."""
    delivered = F.col("delivered")
    opened = F.col("opened")
    return summaries.groupBy("campaign_id").agg(
        F.count("*").alias("mails"),
        F.count_distinct("hcp_id").alias("recipients"),
        F.count_if("sent").alias("sent_mails"),
        F.count_if(delivered).alias("delivered_mails"),
        F.count_if(opened).alias("opened_mails"),
        F.count_if(opened & ~delivered).alias("opened_undelivered_mails"),
        F.try_divide(F.count_if(opened & delivered), F.count_if(delivered)).alias(
            "open_rate"
        ),
    )


def compute_unopened_streaks(summaries: DataFrame) -> DataFrame:
    """Compute each recipient's longest and current streak of consecutive unopened emails.

    Emails with the same running count of opens form one streak. The count is computed in slices to
    handle skew, since a shared mailbox can receive more emails than one task should sort.
    """
    with_streak_ids = with_running_totals(
        summaries.filter(all_not_null("sent_at")).select(
            *MAIL_KEY, "sent_at", "opened"
        ),
        {"run": F.col("opened").cast("int")},
        order_by=["sent_at", "transaction_id"],
        within=["hcp_id"],
    )
    return (
        with_streak_ids.groupBy("hcp_id", "run")
        .agg(
            F.count("*").alias("mails"), F.count_if(~F.col("opened")).alias("unopened")
        )
        .groupBy("hcp_id")
        .agg(
            F.sum("mails").alias("mails"),
            F.max("run").alias("opened_mails"),
            F.max("unopened").alias("longest_unopened_run"),
            F.max_by("unopened", "run").alias("current_unopened_run"),
        )
    )


def estimate_open_latency(summaries: DataFrame) -> DataFrame:
    """Compute approximate percentiles of send-to-first-open latency per campaign, in seconds.

    Emails that appear opened before they were sent, due to clock skew, are excluded.
    """
    latency = (
        (F.col("opened_at") - F.col("sent_at")).cast("decimal(20, 6)").cast("double")
    )
    fractions = [percentile / 100 for percentile in LATENCY_PERCENTILES]
    estimates = F.percentile_approx(latency, fractions, LATENCY_ACCURACY)
    return (
        summaries.filter("opened_at >= sent_at")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("opened_mails"),
            *(
                estimates[i].alias(f"p{pct}_seconds")
                for i, pct in enumerate(LATENCY_PERCENTILES)
            ),
        )
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's sent-to-opened funnel, to identify where recipients drop off."""
    return compute_campaign_funnel(mail_summaries(read_table(spark, data_dir, EMAIL)))


def email_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unopened email streaks per HCP, to identify who should be emailed less often."""
    return compute_unopened_streaks(mail_summaries(read_table(spark, data_dir, EMAIL)))


def approx_open_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate open latency per campaign, to schedule reminders and follow-up calls."""
    return estimate_open_latency(mail_summaries(read_table(spark, data_dir, EMAIL)))
