"""Time from joining the roster to the first purchase of our brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hcplens.operators.joins import left_join_all
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.plans.sales.features import is_purchase
from hcplens.plans.timeline.bounds import SalesCalendar
from hcplens.sources.schemas import ROSTER, SALES
from hcplens.sources.tables import read_tables


def compute_adoption_curves(
    hcps: DataFrame, sales: DataFrame, calendar: SalesCalendar
) -> DataFrame:
    """Compute Kaplan-Meier cumulative adoption among new HCPs by specialty and tenure week.

    HCPs with no purchase are right-censored at the last sales date, so recent joiners do not bias
    the curve downward. Purchases before the join date count as week 0. The result has one row per
    specialty and week with a first purchase or a censored observation.
    """
    first_purchases = (
        sales.filter(is_purchase())
        .groupBy("hcp_id")
        .agg(F.min("week_start").alias("first_bought"))
    )
    new_hcps = hcps.filter(F.col("join_date").between(calendar.first, calendar.last))
    duration_days = F.datediff(F.coalesce("first_bought", calendar.last), "join_date")
    tenure_week = F.floor(F.greatest(duration_days, F.lit(0)) / 7).cast("int")
    weekly_counts = (
        left_join_all(new_hcps, "hcp_id", first_purchases)
        .groupBy("specialty", tenure_week.alias("tenure_week"))
        .agg(
            F.count("*").alias("leaving"), F.count("first_bought").alias("first_buyers")
        )
    )

    tenure_window = Window.partitionBy("specialty").orderBy("tenure_week")
    at_risk_window = tenure_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    survival = F.product(1 - F.col("first_buyers") / F.col("waiting_hcps")).over(
        tenure_window
    )
    return weekly_counts.withColumn(
        "waiting_hcps", F.sum("leaving").over(at_risk_window)
    ).select(
        "specialty",
        "tenure_week",
        "waiting_hcps",
        "first_buyers",
        (1 - survival).alias("share_bought"),
    )


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time to first purchase by specialty, to guide how long new HCPs stay Unknown."""
    roster, sales = read_tables(spark, data_dir, ROSTER, SALES)
    return compute_adoption_curves(
        build_canonical_roster(roster), sales, SalesCalendar.of(sales)
    )
