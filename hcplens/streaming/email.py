"""Streaming email jobs: event deduplication, per-email state and delivery alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import any_of, all_not_null
from hcplens.functions.dates import expand_with_offset
from hcplens.functions.labels import is_delivered, is_sent
from hcplens.operators.joins import split_by_bitmap_filter, union_by_name
from hcplens.plans.email.events import MAIL_KEY
from hcplens.plans.email.mails import mail_summaries
from hcplens.sources.schemas import EMAIL
from hcplens.sources.stored import (
    DAY,
    MONTH,
    AppendTable,
    KeyedTable,
    MonthlyTable,
    collect_distinct_dates,
    to_month_starts,
    filter_by_days,
    with_day,
    with_month,
)
from hcplens.sources.tables import create_small_dataframe
from hcplens.streaming.deliveries import (
    process_available_batches,
    process_available_updates,
    read_deliveries,
)
from hcplens.workspace import new_run_dir

ALERT_COLUMNS = (*MAIL_KEY, "sent_at", "deadline")


class DeduplicatedEventTable:
    """A table that stores each email event once, no matter how late duplicates arrive.

    Duplicates share a timestamp, so a batch is compared only with stored events from the same
    dates, and only the few candidate matches among those are shuffled. The table itself serves as
    the deduplication state, whereas ``dropDuplicates`` would keep a second copy of the whole log in
    the state store and send all duplicates of an event to one task.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        schema = f"{EMAIL.ddl}, {DAY} date, {MONTH} date"
        self._table = AppendTable(spark, f"{output_dir}/events", schema)

    def add(self, batch_name: str, events: DataFrame) -> None:
        """Deduplicate a batch and append the events that are not already stored."""
        existing = filter_by_days(
            self._table.read(), collect_distinct_dates(events, "event_date")
        )
        candidates, _ = split_by_bitmap_filter(existing, events, list(EMAIL.columns))
        new_events = (
            union_by_name([events, candidates.withColumn("stored", F.lit(True))])
            .groupBy(*EMAIL.columns)
            .agg(F.count("stored").alias("stored_copies"))
            .filter("stored_copies = 0")
        )
        self._table.append(batch_name, with_day(new_events, "event_date"))

    def read(self) -> DataFrame:
        """Read all deduplicated events."""
        return self._table.read().drop(DAY, MONTH)


def compute_mail_states(events: DataFrame) -> DataFrame:
    """Return each email's furthest funnel stage, stage timestamps and sequence anomaly flags."""
    sent = F.col("sent")
    delivered = F.col("delivered")
    opened = F.col("opened")
    stage = F.when(opened, "Opened").when(delivered, "Delivered").when(sent, "Sent")
    out_of_order = F.expr(
        "delivered_at < sent_at OR opened_at < sent_at OR opened_at < delivered_at"
    )
    return mail_summaries(events).select(
        *MAIL_KEY,
        "sent_at",
        "delivered_at",
        "opened_at",
        stage.otherwise("Other").alias("stage"),
        (opened & ~delivered).alias("opened_but_not_delivered"),
        F.coalesce(out_of_order, F.lit(False)).alias("out_of_order"),
    )


def find_unconfirmed_sends(sends: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Return the distinct ``sends`` with no delivery confirmation in the following 24 hours.

    The window spans the end of one day and the start of the next, so only each day's first and last
    confirmation matter. A send joins to at most two rows, however many events its email has.
    """
    daily_bounds = confirmations.groupBy(
        F.col("hcp_id").alias("recipient"),
        F.col("transaction_id").alias("mail"),
        F.to_date("event_date").alias("day"),
    ).agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    is_confirmed = F.expr("hcp_id = recipient AND transaction_id = mail") & any_of(
        F.col(column).between(F.col("sent_at"), F.col("deadline"))
        for column in ("first", "last")
    )
    return (
        sends.select(*MAIL_KEY, "sent_at")
        .distinct()
        .withColumn("deadline", F.expr("sent_at + INTERVAL 24 HOURS"))
        .join(
            daily_bounds,
            is_confirmed & (F.col("day") == F.to_date("sent_at")),
            "left_anti",
        )
        .join(
            daily_bounds,
            is_confirmed & (F.col("day") == F.to_date("deadline")),
            "left_anti",
        )
    )


class DeliveryAlerts:
    """Tracks unconfirmed sends and flags those past their deadline as alerts.

    Deadlines are compared with the maximum event time seen. A late confirmation clears its alert,
    and confirmations are retained because the matching send event may arrive after them.
    """

    _CLOCK = "event_date timestamp_ntz"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        base_ddl = f"hcp_id string, transaction_id string, {MONTH} date"
        send_ddl = "sent_at timestamp_ntz, deadline timestamp_ntz, is_alert boolean"
        self._unconfirmed = MonthlyTable(
            spark, f"{output_dir}/alerts", f"{base_ddl}, {send_ddl}"
        )
        confirmation_ddl = f"{base_ddl}, {DAY} date, {self._CLOCK}"
        self._confirmations = AppendTable(
            spark, f"{output_dir}/delivered", confirmation_ddl
        )
        self._clock = KeyedTable(spark, f"{output_dir}/clock", self._CLOCK, keys=[])

    def update(self, batch_name: str, events: DataFrame) -> None:
        """Process a batch of events, overwriting the month partitions whose sends it can affect."""
        valid_events = events.filter(all_not_null(*MAIL_KEY, "event_date"))
        new_confirmations = with_day(valid_events.filter(is_delivered()), "event_date")
        self._confirmations.append(batch_name, new_confirmations)

        # Include the previous max event time so that sends pending at that time are re-evaluated.
        event_times = events.select("event_date").union(self._clock.read()).dropna()
        max_time_by_day = dict(
            event_times.groupBy(F.to_date("event_date"))
            .agg(F.max("event_date"))
            .collect()
        )
        max_time_df = create_small_dataframe(
            events.sparkSession,
            [(max(max_time_by_day.values(), default=None),)],
            self._CLOCK,
        )
        months = to_month_starts(expand_with_offset(max_time_by_day, -1))
        confirmation_days = expand_with_offset(max_time_by_day, 1)

        new_sends = valid_events.filter(is_sent()).withColumnRenamed(
            "event_date", "sent_at"
        )
        # Emails outside this batch have already been checked against all their confirmations.
        confirmations, _ = split_by_bitmap_filter(
            filter_by_days(self._confirmations.read(), confirmation_days),
            valid_events,
            MAIL_KEY,
        )
        unconfirmed = find_unconfirmed_sends(
            union_by_name([new_sends, self._unconfirmed.read_months(months)]),
            confirmations,
        ).withColumn("is_alert", F.col("deadline") < max_time_df.scalar())
        self._unconfirmed.replace_months(
            batch_name, with_month(unconfirmed, "sent_at"), months
        )
        self._clock.replace(batch_name, max_time_df)

    def read(self) -> DataFrame:
        """Read the active alerts."""
        return self._unconfirmed.read().filter("is_alert").select(*ALERT_COLUMNS)


def stream_email_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate email events into ``<output_dir>/events``, with no limit on lateness."""
    output_dir = output_dir or new_run_dir(spark, "stream_email_dedup")
    table = DeduplicatedEventTable(spark, output_dir)
    process_available_batches(
        read_deliveries(spark, data_dir, EMAIL, output_dir), output_dir, table.add
    )
    return table.read()


def stream_email_txn_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each email's state into ``<output_dir>/mails``, flagging anomalous event sequences."""
    output_dir = output_dir or new_run_dir(spark, "stream_email_txn_state")
    states = compute_mail_states(read_deliveries(spark, data_dir, EMAIL, output_dir))
    table = KeyedTable(spark, f"{output_dir}/mails", states.schema, MAIL_KEY)
    process_available_updates(states, output_dir, table.upsert)
    return table.read()


def stream_undelivered_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for emails with no delivery confirmation within 24 hours."""
    output_dir = output_dir or new_run_dir(spark, "stream_undelivered_alerts")
    alerts = DeliveryAlerts(spark, output_dir)
    process_available_batches(
        read_deliveries(spark, data_dir, EMAIL, output_dir), output_dir, alerts.update
    )
    return alerts.read()
