"""Gap-filled weekly time series for Active HCPs.

The sales feed omits weeks without sales, so the dense series is several times larger. To avoid
shuffling the missing weeks, they are generated after the last shuffle or handled analytically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null, total
from hcplens.functions.labels import is_active
from hcplens.functions.measures import sum_money
from hcplens.operators.joins import hot_keys, lookup_join, union_by_name
from hcplens.plans.roster.canonical import active_hcps, build_canonical_roster
from hcplens.plans.sales.features import sum_sales
from hcplens.plans.timeline.bounds import (
    ACTIVITY_MONTHS,
    Lookback,
    SalesCalendar,
    compute_date_bounds,
)
from hcplens.sources.schemas import KOL, ROSTER, SALES
from hcplens.sources.tables import read_tables

_WEEKS_PER_MASK = 64


def _explode_range(start: Column | int, stop: Column | int, step: int = 1) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(stop), F.lit(step)))


def build_weekly_spine(active_roster: DataFrame, calendar: SalesCalendar) -> DataFrame:
    """Build a date spine with one row per HCP in ``active_roster`` and calendar week."""
    week_no = F.col("week_no")
    return (
        active_roster.withColumn("week_no", _explode_range(0, calendar.weeks))
        .filter(week_no < calendar.weeks)
        .select("hcp_id", calendar.week_start(week_no).alias("week_start"), "join_date")
    )


def fill_missing_weeks(
    active_roster: DataFrame, sales: DataFrame, calendar: SalesCalendar
) -> DataFrame:
    """Return the sales rows of Active HCPs, plus a zero-filled row for each missing week.

    Rows in the same week are not aggregated. Sales not aligned to a calendar week start are dropped.
    """
    aligned_sales = sales.filter(all_not_null("hcp_id") & calendar.has("week_start"))
    active_sales = lookup_join(
        aligned_sales, active_roster, ["hcp_id"], hot=hot_keys(sales, ["hcp_id"])
    )
    return union_by_name(
        [active_sales, _find_missing_weeks(active_roster, aligned_sales, calendar)]
    ).select(
        "hcp_id",
        "week_start",
        "join_date",
        F.zeroifnull("our_brand_sales").alias("our_brand_sales"),
        F.zeroifnull("competitor_brand_sales").alias("competitor_brand_sales"),
        "channel",
        (all_not_null("join_date") & (F.col("join_date") <= F.col("week_start"))).alias(
            "in_tenure"
        ),
    )


def _find_missing_weeks(
    active_roster: DataFrame, aligned_sales: DataFrame, calendar: SalesCalendar
) -> DataFrame:
    """Find the weeks with no sales row, using bitmasks with one bit per HCP and week."""
    week_no = F.col("week_no")
    mask_start = F.col("mask_start")
    bit_index = week_no % _WEEKS_PER_MASK
    week_masks = (
        aligned_sales.withColumn("week_no", calendar.week_no("week_start"))
        .groupBy("hcp_id", (week_no - bit_index).alias("mask_start"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
            ).alias("mask")
        )
    )
    return (
        active_roster.withColumn(
            "mask_start", _explode_range(0, calendar.weeks, _WEEKS_PER_MASK)
        )
        .join(week_masks, ["hcp_id", "mask_start"], "left")
        .withColumn(
            "week_no", _explode_range(mask_start, mask_start + (_WEEKS_PER_MASK - 1))
        )
        .filter(
            (week_no < calendar.weeks)
            & (F.getbit(F.zeroifnull("mask"), bit_index) == 0)
        )
        .select("hcp_id", "join_date", calendar.week_start(week_no).alias("week_start"))
    )


def build_dense_features(
    active_roster: DataFrame,
    sales: DataFrame,
    calendar: SalesCalendar,
    lookback: Lookback,
) -> DataFrame:
    """Compute mean, volatility and trend over in-tenure lookback weeks; missing weeks count as 0."""
    start_date = F.greatest(
        "join_date", lookback.start(ACTIVITY_MONTHS), calendar.first
    )
    week_ranges = (
        active_roster.filter(all_not_null("join_date"))
        .select(
            "hcp_id", calendar.week_no(F.date_add(start_date, 6)).alias("first_week_no")
        )
        .withColumn("weeks", (calendar.weeks - F.col("first_week_no")).cast("bigint"))
        .filter("weeks > 0")
    )
    weekly_sales = (
        sales.filter(
            calendar.has("week_start") & lookback.covers("week_start", ACTIVITY_MONTHS)
        )
        .groupBy("hcp_id", calendar.week_no("week_start").alias("week_no"))
        .agg(sum_money("our_brand_sales").alias("amount"))
    )

    n_weeks = F.col("weeks")
    week_offset = F.col("week_no") - F.col("first_week_no")
    amount = F.when(week_offset >= 0, F.col("amount"))
    n_observed = F.count(amount)
    mean = F.zeroifnull(F.avg(amount))
    # Pool observed and zero-filled weeks using only non-negative terms to avoid cancellation error.
    sum_sq_dev = n_observed * (
        F.zeroifnull(F.var_pop(amount)) + mean * mean * (n_weeks - n_observed) / n_weeks
    )
    slope_numerator = total(amount * (week_offset - (n_weeks - 1) / 2))
    return (
        week_ranges.join(weekly_sales, "hcp_id", "left")
        .groupBy("hcp_id", "weeks")
        .agg(
            F.count_if(amount > 0).alias("buying_weeks"),
            (total(amount) / n_weeks).alias("avg_weekly_sales"),
            F.sqrt(F.try_divide(sum_sq_dev, n_weeks - 1)).alias("sales_volatility"),
            F.try_divide(slope_numerator * 12, n_weeks * (n_weeks * n_weeks - 1)).alias(
                "weekly_trend"
            ),
        )
    )


def reconcile_series(
    hcps: DataFrame, sales: DataFrame, calendar: SalesCalendar
) -> DataFrame:
    """Aggregate all sales by month and the first reason, if any, for exclusion from the series."""
    category = (
        F.when(F.isnull("hcp_id"), "missing_id")
        .when(F.isnull("week_start"), "missing_week")
        .when(F.isnull("status"), "not_on_roster")
        .when(~is_active(), "terminated")
        .when(~calendar.has("week_start"), "off_grid")
        .when(F.col("join_date") <= F.col("week_start"), "in_tenure")
        .otherwise("outside_tenure")
    )
    return (
        sum_sales(sales, "hcp_id", "week_start")
        .join(hcps.select("hcp_id", "status", "join_date"), "hcp_id", "left")
        .groupBy(
            F.trunc("week_start", "month").alias("month_start"), category.alias("fate")
        )
        .agg(
            F.sum("sales_rows").alias("sales_rows"),
            sum_money("ours").alias("our_sales"),
            sum_money("competitors").alias("competitor_sales"),
        )
    )


def sales_skeleton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per Active HCP and calendar week, as a date spine for weekly metrics."""
    roster, sales = read_tables(spark, data_dir, ROSTER, SALES)
    return build_weekly_spine(active_hcps(roster), SalesCalendar.of(sales))


def sales_skeleton_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly sales per Active HCP, flagging weeks on or after the join date."""
    roster, sales = read_tables(spark, data_dir, ROSTER, SALES)
    return fill_missing_weeks(active_hcps(roster), sales, SalesCalendar.of(sales))


def sales_features_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over zero-filled weekly sales, so rare large orders do not inflate means."""
    roster, sales, kol = read_tables(spark, data_dir, ROSTER, SALES, KOL)
    bounds = compute_date_bounds(sales, kol).first()
    calendar = SalesCalendar(bounds.min_week, bounds.max_week)
    return build_dense_features(
        active_hcps(roster), sales, calendar, Lookback(bounds.ref_date)
    )


def sales_skeleton_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the weekly series with the sales feed by month to explain any shortfall."""
    roster, sales = read_tables(spark, data_dir, ROSTER, SALES)
    return reconcile_series(
        build_canonical_roster(roster), sales, SalesCalendar.of(sales)
    )
