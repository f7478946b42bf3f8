"""Per-HCP sales features over the lookback window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import alias_columns, any_row, all_not_null, total
from hcplens.plans.timeline.bounds import ACTIVITY_MONTHS, Lookback
from hcplens.sources.schemas import KOL, SALES
from hcplens.sources.tables import read_tables

SALES_TOTAL = "total_our_sales_24m"
COMPETITOR_TOTAL = "total_competitor_sales_24m"


def is_purchase() -> Column:
    """Return whether a row is a purchase of our brand, as opposed to a return or zero sales."""
    return F.col("our_brand_sales") > 0


def build_sales_features(sales: DataFrame, lookback: Lookback) -> DataFrame:
    """Compute totals, mean, volatility and recency for each HCP with sales rows in the window.

    Each input row is one observation, so missing weeks do not lower the mean.
    """
    features = {
        SALES_TOTAL: F.sum("our_brand_sales"),
        COMPETITOR_TOTAL: F.sum("competitor_brand_sales"),
        "avg_weekly_our_sales_24m": F.avg("our_brand_sales"),
        "sales_volatility_24m": F.stddev_samp("our_brand_sales"),
        "last_sale_date": F.max("week_start"),
    }
    lookback_sales = sales.filter(
        all_not_null("hcp_id") & lookback.covers("week_start", ACTIVITY_MONTHS)
    )
    return lookback_sales.groupBy("hcp_id").agg(*alias_columns(features))


def sum_sales(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate by ``keys`` into a row count, our and competitor totals, and a purchase flag."""
    return sales.groupBy(*keys).agg(
        F.count("*").alias("sales_rows"),
        total("our_brand_sales").alias("ours"),
        total("competitor_brand_sales").alias("competitors"),
        any_row(is_purchase()).alias("bought"),
    )


def sum_sales_by_date(sales: DataFrame) -> DataFrame:
    """Apply `sum_sales` per HCP and sales date, across all channels.

    The result has at most one row per HCP and day, which keeps per-HCP window partitions small
    regardless of input skew.
    """
    return sum_sales(
        sales.filter(all_not_null("hcp_id", "week_start")), "hcp_id", "week_start"
    )


def sales_features_24m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 24-month sales features for every buyer, including those not on the roster."""
    sales, kol = read_tables(spark, data_dir, SALES, KOL)
    return build_sales_features(sales, Lookback.of(sales, kol))
