"""Per-HCP sales trends: rolling totals, lapses, brand switches and outliers.

Window functions run on sales pre-aggregated to one row per HCP and date, so partition size is
bounded by the date range even for heavily skewed accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null, total
from hcplens.functions.measures import brand_share, round_to_cents, sum_money
from hcplens.plans.sales.features import sum_sales_by_date
from hcplens.plans.timeline.bounds import SalesCalendar
from hcplens.sources.schemas import SALES
from hcplens.sources.tables import read_table

LAPSE_DAYS = 91
HALF_YEAR_DAYS = 182

# Scale factor and standard outlier threshold for the Iglewicz-Hoaglin modified z-score.
ROBUST_Z_FACTOR = 0.6745
ROBUST_Z_LIMIT = 3.5


def compute_rolling_sales(sales: DataFrame) -> DataFrame:
    """Compute trailing 4-, 13- and 52-week totals for each HCP and sales date."""
    hcp_window = Window.partitionBy("hcp_id").orderBy("day")

    def rolling_sum(column: str, weeks: int) -> Column:
        return round_to_cents(
            F.sum(column).over(hcp_window.rangeBetween(1 - 7 * weeks, 0))
        )

    return (
        sum_sales_by_date(sales)
        .withColumn("day", F.unix_date("week_start"))
        .select(
            "hcp_id",
            "week_start",
            round_to_cents("ours").alias("our_sales"),
            rolling_sum("ours", 4).alias("our_sales_4w"),
            rolling_sum("ours", 13).alias("our_sales_13w"),
            rolling_sum("ours", 52).alias("our_sales_52w"),
            rolling_sum("competitors", 52).alias("competitor_sales_52w"),
        )
        .withColumn(
            "brand_share_52w", brand_share("our_sales_52w", "competitor_sales_52w")
        )
    )


def find_purchase_lapses(sales: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Find gaps of more than 13 weeks after a purchase and sum competitor sales in each gap.

    A gap with no subsequent purchase is measured up to the last sales date.

    A single sort finds each date's last and next purchase, so only rows within lapses are grouped.
    """
    hcp_window = Window.partitionBy("hcp_id").orderBy("week_start")
    adjacent_purchases = {
        "last_purchase": F.max("purchase").over(
            hcp_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "next_purchase": F.expr("lead(purchase) IGNORE NULLS").over(hcp_window),
    }
    gap_end = F.coalesce("next_purchase", calendar.last)
    return (
        sum_sales_by_date(sales)
        .withColumn("purchase", F.when(F.col("bought"), F.col("week_start")))
        .withColumns(adjacent_purchases)
        .withColumn("gap_days", F.datediff(gap_end, "last_purchase"))
        .filter(F.col("gap_days") > LAPSE_DAYS)
        .groupBy("hcp_id", "last_purchase", "next_purchase", "gap_days")
        .agg(
            sum_money("competitors", F.isnull("purchase")).alias(
                "competitor_sales_in_gap"
            )
        )
    )


def find_brand_switchers(sales: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Find HCPs whose top brand by sales changed between the last two half-year periods."""
    week_start = F.col("week_start")
    is_recent = week_start > F.date_sub(calendar.last, HALF_YEAR_DAYS)
    half_year_totals = (
        sales.filter(
            all_not_null("hcp_id")
            & (week_start > F.date_sub(calendar.last, 2 * HALF_YEAR_DAYS))
        )
        .groupBy("hcp_id")
        .agg(
            sum_money("our_brand_sales", where=~is_recent).alias("ours_earlier"),
            sum_money("competitor_brand_sales", where=~is_recent).alias(
                "theirs_earlier"
            ),
            sum_money("our_brand_sales", where=is_recent).alias("ours_recent"),
            sum_money("competitor_brand_sales", where=is_recent).alias("theirs_recent"),
        )
    )
    is_won = F.expr("ours_earlier < theirs_earlier AND ours_recent > theirs_recent")
    is_lost = F.expr("ours_earlier > theirs_earlier AND ours_recent < theirs_recent")
    return half_year_totals.select(
        "hcp_id",
        F.when(is_won, "won").when(is_lost, "lost").alias("direction"),
        brand_share("ours_earlier", "theirs_earlier").alias("earlier_share"),
        brand_share("ours_recent", "theirs_recent").alias("recent_share"),
        round_to_cents(F.col("ours_recent") + F.col("theirs_recent")).alias(
            "recent_volume"
        ),
    ).filter(all_not_null("direction", "earlier_share", "recent_share"))


def find_outlier_weeks(sales: DataFrame) -> DataFrame:
    """Find each HCP's outlier weeks by modified z-score, based on median absolute deviation."""
    hcp_window = Window.partitionBy("hcp_id")
    deviation = F.col("week_sales") - F.col("median_sales")
    return (
        sum_sales_by_date(sales.filter(all_not_null("our_brand_sales")))
        .select("hcp_id", "week_start", round_to_cents("ours").alias("week_sales"))
        .withColumn("median_sales", F.median("week_sales").over(hcp_window))
        .withColumn("median_deviation", F.median(F.abs(deviation)).over(hcp_window))
        .withColumn(
            "robust_z", F.try_divide(deviation * ROBUST_Z_FACTOR, "median_deviation")
        )
        .filter(F.abs("robust_z") > ROBUST_Z_LIMIT)
    )


def sales_rolling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trailing 4-, 13- and 52-week sales and 52-week brand share per HCP and date."""
    return compute_rolling_sales(read_table(spark, data_dir, SALES))


def sales_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lapses in purchases of our brand, with competitor sales during each lapse."""
    sales = read_table(spark, data_dir, SALES)
    return find_purchase_lapses(sales, SalesCalendar.of(sales))


def brand_switchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report HCPs won from or lost to competitors between the last two half-year periods."""
    sales = read_table(spark, data_dir, SALES)
    return find_brand_switchers(sales, SalesCalendar.of(sales))


def sales_outlier_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly sales outliers for review before they affect persona assignment."""
    return find_outlier_weeks(read_table(spark, data_dir, SALES))
