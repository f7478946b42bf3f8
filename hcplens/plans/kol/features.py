"""KOL event attendance features and sales lift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null
from hcplens.functions.measures import round_to_cents
from hcplens.functions.scores import score_by_attendance
from hcplens.operators.joins import lookup_join, union_by_name
from hcplens.plans.timeline.bounds import ACTIVITY_MONTHS, Lookback, SalesCalendar
from hcplens.sources.schemas import KOL, SALES
from hcplens.sources.tables import read_tables

LIFT_DAYS = 84


def build_kol_features(kol: DataFrame, lookback: Lookback) -> DataFrame:
    """Return the attendance row count and latest event date per attendee in the lookback window."""
    in_window = kol.filter(
        all_not_null("hcp_id") & lookback.covers("event_date", ACTIVITY_MONTHS)
    )
    return in_window.groupBy("hcp_id").agg(
        F.count("*").alias("kol_count_24m"),
        F.max("event_date").alias("last_kol_event_date"),
    )


def deduplicate_attendances(kol: DataFrame) -> DataFrame:
    """Deduplicate attendances by HCP and event, keeping the earliest event date."""
    return (
        kol.filter(all_not_null("hcp_id", "event_id"))
        .groupBy("hcp_id", "event_id")
        .agg(F.min("event_date").alias("event_date"))
    )


def compute_event_sales_lift(
    kol: DataFrame, sales: DataFrame, calendar: SalesCalendar
) -> DataFrame:
    """Compare each attendee's sales in the 12 weeks before an event and the 12 starting that day.

    Attendances too close to either end of the sales feed are excluded. Sales and events are unioned
    into one daily timeline per HCP, which avoids join fan-out for frequent speakers.
    """
    min_date = F.date_add(calendar.first, LIFT_DAYS)
    max_date = F.date_sub(calendar.last, LIFT_DAYS - 1)
    eligible = deduplicate_attendances(kol).filter(
        F.col("event_date").between(min_date, max_date)
    )
    sales_rows = sales.filter(all_not_null("hcp_id", "week_start")).withColumn(
        "day", F.unix_date("week_start")
    )
    attendance_rows = eligible.withColumn("day", F.unix_date("event_date"))
    hcp_window = Window.partitionBy("hcp_id").orderBy("day")

    def sum_sales_between(start: int, end: int) -> Column:
        return round_to_cents(
            F.zeroifnull(F.sum("ours").over(hcp_window.rangeBetween(start, end)))
        )

    event_sales = (
        union_by_name([sales_rows, attendance_rows])
        .groupBy("hcp_id", "day")
        .agg(
            F.sum("our_brand_sales").alias("ours"),
            F.max("event_date").alias("event_date"),
        )
        .select(
            "hcp_id",
            "event_date",
            sum_sales_between(-LIFT_DAYS, -1).alias("sales_before"),
            sum_sales_between(0, LIFT_DAYS - 1).alias("sales_after"),
        )
        .filter(all_not_null("event_date"))
    )
    lift = round_to_cents(F.col("sales_after") - F.col("sales_before"))
    return lookup_join(eligible, event_sales, ["hcp_id", "event_date"]).withColumn(
        "lift", lift
    )


def kol_features_24m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and score each attendee's KOL events over the last 24 months."""
    sales, kol = read_tables(spark, data_dir, SALES, KOL)
    features = build_kol_features(kol, Lookback.of(sales, kol))
    return features.withColumn("kol_score", score_by_attendance("kol_count_24m"))


def kol_event_sales_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change in each attendee's sales from before to after a KOL event."""
    sales, kol = read_tables(spark, data_dir, SALES, KOL)
    return compute_event_sales_lift(kol, sales, SalesCalendar.of(sales))
