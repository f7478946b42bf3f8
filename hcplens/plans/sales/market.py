"""Sales by roster segment, pre-aggregated per HCP and period before the roster join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null
from hcplens.functions.dates import quarter_number
from hcplens.functions.measures import brand_share, sum_money
from hcplens.operators.joins import lookup_join
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.plans.sales.features import sum_sales
from hcplens.plans.timeline.bounds import SalesCalendar
from hcplens.sources.schemas import ROSTER, SALES
from hcplens.sources.tables import read_tables


def compute_monthly_share(hcps: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute buyers, sales, brand share and prior-year share by month, state and channel.

    Sales with no roster match are grouped under a null state, so totals reconcile with the feed.
    """
    month = F.trunc("week_start", "month").alias("month_start")
    monthly_sales = sum_sales(
        sales.filter(all_not_null("week_start")), "hcp_id", "channel", month
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy("state", "channel")
        .orderBy(month_index)
        .rangeBetween(-12, -12)
    )
    return (
        lookup_join(monthly_sales, hcps.select("hcp_id", "state"), ["hcp_id"], "left")
        .groupBy("month_start", "state", "channel")
        .agg(
            F.count_if(F.col("bought") & all_not_null("hcp_id")).alias("buyers"),
            sum_money("ours").alias("our_sales"),
            sum_money("competitors").alias("competitor_sales"),
        )
        .withColumn("brand_share", brand_share("our_sales", "competitor_sales"))
        .withColumn(
            "brand_share_year_ago", F.max("brand_share").over(prior_year_window)
        )
    )


def compute_cohort_retention(
    hcps: DataFrame, sales: DataFrame, calendar: SalesCalendar
) -> DataFrame:
    """Compute quarterly retention by join quarter for HCPs who joined in the sales date range."""
    cohort_members = hcps.filter(
        F.col("join_date").between(calendar.first, calendar.last)
    ).select("hcp_id", F.trunc("join_date", "quarter").alias("cohort_start"))
    cohort_quarter = quarter_number("cohort_start")
    cohort_sales = (
        sum_sales(sales, "hcp_id", quarter_number("week_start").alias("quarter_no"))
        .join(cohort_members, "hcp_id")
        .groupBy(
            "cohort_start",
            (F.col("quarter_no") - cohort_quarter).alias("quarters_since"),
        )
        .agg(
            F.count_if("bought").alias("buying_hcps"),
            sum_money("ours").alias("our_sales"),
        )
    )
    quarters_since = F.explode(
        F.sequence(F.lit(0), quarter_number(calendar.last) - cohort_quarter)
    )
    return (
        cohort_members.groupBy("cohort_start")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("quarters_since", quarters_since)
        .join(cohort_sales, ["cohort_start", "quarters_since"], "left")
        .fillna(0, ["buying_hcps", "our_sales"])
        .select(
            "cohort_start",
            "quarters_since",
            "cohort_size",
            "buying_hcps",
            (F.col("buying_hcps") / F.col("cohort_size")).alias("retention"),
            "our_sales",
        )
    )


def market_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly market share by state and channel, with a year-over-year comparison."""
    roster, sales = read_tables(spark, data_dir, ROSTER, SALES)
    return compute_monthly_share(build_canonical_roster(roster), sales)


def join_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each quarterly join cohort that buys in each quarter of tenure."""
    roster, sales = read_tables(spark, data_dir, ROSTER, SALES)
    return compute_cohort_retention(
        build_canonical_roster(roster), sales, SalesCalendar.of(sales)
    )
