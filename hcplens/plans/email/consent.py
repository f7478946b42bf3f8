"""Email consent status and detection of emails sent after an HCP opted out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null
from hcplens.functions.labels import is_sent, is_unsubscribed
from hcplens.operators.joins import hot_keys, lookup_join
from hcplens.plans.email.mails import mail_summaries
from hcplens.sources.schemas import CONSENT_EVENTS, EMAIL
from hcplens.sources.tables import read_table, read_tables

GRACE_DAYS = 10


def find_mails_after_opt_out(
    email: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Summarise emails first sent more than ``grace_days`` after each HCP's earliest unsubscribe.

    The email log has no resubscribe event, so opt-outs are treated as permanent.
    """
    opt_outs = (
        email.filter(is_unsubscribed() & all_not_null("hcp_id", "event_date"))
        .groupBy("hcp_id")
        .agg(F.min("event_date").alias("unsubscribed_at"))
    )
    grace_period_end = F.col("unsubscribed_at") + F.make_dt_interval(F.lit(grace_days))
    sent = email.filter(is_sent())
    return (
        lookup_join(
            mail_summaries(sent), opt_outs, ["hcp_id"], hot=hot_keys(sent, ["hcp_id"])
        )
        .filter(F.col("sent_at") > grace_period_end)
        .groupBy("hcp_id", "unsubscribed_at")
        .agg(
            F.count("*").alias("unwanted_mails"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def get_latest_consent(email: DataFrame, consent_events: DataFrame) -> DataFrame:
    """Return each HCP's latest timestamped consent change from the email log or consent events.

    ``source`` names the originating table. Timestamp ties prefer opt-outs, then the email log.
    """
    email_opt_outs = email.filter(is_unsubscribed()).select(
        "hcp_id",
        F.col("event_date").alias("changed_at"),
        F.lit(True).alias("withdrawn"),
        F.lit(EMAIL.name).alias("source"),
    )
    status = F.col("consent_status")
    consent_changes = consent_events.filter(
        status.isin("Subscribed", "Unsubscribed")
    ).select(
        "hcp_id", "changed_at", status == "Unsubscribed", F.lit(CONSENT_EVENTS.name)
    )
    has_consent = (~F.col("latest.withdrawn")).alias("may_be_mailed")
    return (
        email_opt_outs.union(consent_changes)
        .filter(all_not_null("hcp_id", "changed_at"))
        .groupBy("hcp_id")
        .agg(F.max(F.struct("changed_at", "withdrawn", "source")).alias("latest"))
        .select("hcp_id", has_consent, "latest.changed_at", "latest.source")
    )


def email_consent_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current consent status and its timestamp for each HCP with a consent record."""
    return get_latest_consent(*read_tables(spark, data_dir, EMAIL, CONSENT_EVENTS))


def email_after_unsubscribe(
    spark: SparkSession, data_dir: str, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return HCPs emailed after unsubscribing, for the compliance team to suppress."""
    return find_mails_after_opt_out(read_table(spark, data_dir, EMAIL), grace_days)
