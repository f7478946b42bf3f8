"""Email event deduplication and per-email rollups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import any_row, all_not_null, total
from hcplens.functions.labels import EMAIL_STATUSES
from hcplens.sources.schemas import EMAIL
from hcplens.sources.sinks import write_parquet
from hcplens.sources.tables import read_table
from hcplens.workspace import materialise, new_run_dir

log = logging.getLogger(__name__)

MAIL_KEY = ("hcp_id", "transaction_id")

_KEY_PRESENCE_FLAGS = {f"has_{key}": key for key in MAIL_KEY}


def deduplicate_events(email: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its occurrence count in ``copies``."""
    return email.groupBy(*EMAIL.columns).agg(F.count("*").alias("copies"))


def summarise_transactions(email: DataFrame) -> DataFrame:
    """Summarise distinct events per recipient and transaction, including groups with null IDs.

    An email that was opened but never delivered suggests missing events or an automated scanner.

    Duplicates do not affect an email's timestamps or statuses, so these are aggregated from the raw
    log, with one flag per known status. After deduplication, only the few events with duplicates or
    an unknown status go through a second shuffle and ``collect_set``.
    """
    return _build_rollup(email, _find_event_anomalies(email))


def _find_event_anomalies(email: DataFrame) -> DataFrame:
    """Return duplicate count (``repeats``) and unknown statuses (``unusual``) per affected email."""
    status = F.col("activity_status")
    unknown_status = F.when(~status.isin(*EMAIL_STATUSES), status)
    anomalies = deduplicate_events(email).filter(
        (F.col("copies") > 1) | unknown_status.isNotNull()
    )
    return _group_by_mail(anomalies).agg(
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.collect_set(unknown_status).alias("unusual"),
    )


def _build_rollup(email: DataFrame, anomalies: DataFrame) -> DataFrame:
    status = F.col("activity_status")
    summaries = _group_by_mail(email).agg(
        *(any_row(status == name).alias(name) for name in EMAIL_STATUSES),
        F.min("event_date").alias("first_event"),
        F.max("event_date").alias("last_event"),
        F.count("*").alias("received_rows"),
    )
    status_arrays = (
        F.when(F.col(name), F.lit([name])).otherwise(F.array())
        for name in EMAIL_STATUSES
    )
    return summaries.join(anomalies, [*MAIL_KEY, *_KEY_PRESENCE_FLAGS], "left").select(
        *(
            F.when(F.col(flag), F.col(key)).alias(key)
            for flag, key in _KEY_PRESENCE_FLAGS.items()
        ),
        F.sort_array(F.concat(*status_arrays, F.coalesce("unusual", F.array()))).alias(
            "statuses"
        ),
        "first_event",
        "last_event",
        (F.col("received_rows") - F.zeroifnull("repeats")).alias("events_count"),
        (F.col("Opened") & ~F.col("Delivered")).alias("opened_but_not_delivered"),
        "received_rows",
    )


def _group_by_mail(events: DataFrame) -> GroupedData:
    """Group by null-safe keys so that a plain equi-join can reuse the aggregation's shuffle."""
    return events.groupBy(
        *(F.coalesce(key, F.lit("")).alias(key) for key in MAIL_KEY),
        *(all_not_null(key).alias(flag) for flag, key in _KEY_PRESENCE_FLAGS.items()),
    )


def email_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email log without exact duplicates, with an occurrence count for each event."""
    return deduplicate_events(read_table(spark, data_dir, EMAIL))


def email_txn_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per email with its statuses, flagging opens without a delivery event.

    Row counts before and after deduplication are written to ``<output_dir>/row_counts``. Only the
    few emails with duplicates or unknown statuses are materialised to compute them.
    """
    email = read_table(spark, data_dir, EMAIL)
    anomalies = materialise(_find_event_anomalies(email))
    raw_count = F.lit(email.count()).cast("long")
    counts = anomalies.agg(
        raw_count.alias("rows_before"),
        (raw_count - total("repeats")).alias("rows_after"),
    )
    output_dir = output_dir or new_run_dir(spark, "email_txn_rollup")
    stored_counts = write_parquet(counts, f"{output_dir}/row_counts")
    log.info(
        "email events: %d received, %d after dropping repeats", *stored_counts.first()
    )
    return _build_rollup(email.filter(all_not_null("hcp_id")), anomalies).drop(
        "received_rows"
    )


def email_sequence_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails opened without a delivery event, for follow-up with the email provider."""
    return (
        summarise_transactions(
            read_table(spark, data_dir, EMAIL).filter(all_not_null("hcp_id"))
        )
        .filter("opened_but_not_delivered")
        .drop("received_rows", "opened_but_not_delivered")
    )
