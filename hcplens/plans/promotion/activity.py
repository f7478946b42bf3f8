"""Map the four activity feeds to a common schema of HCP id, day and additive amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null, sum_columns
from hcplens.functions.labels import (
    is_delivered,
    is_opened,
    is_planned_call,
    is_actual_call,
)
from hcplens.operators.joins import union_by_name
from hcplens.sources.schemas import CALLS, EMAIL, KOL, SALES, Feed
from hcplens.sources.tables import Market

AMOUNTS = {
    "our_sales": "double",
    "competitor_sales": "double",
    "delivered": "bigint",
    "opened": "bigint",
    "planned_calls": "double",
    "actual_calls": "double",
    "kol_rows": "bigint",
}

ACTIVITY_FEEDS = (SALES, EMAIL, CALLS, KOL)


def _amount_expressions(feed: Feed) -> dict[str, Column]:
    """Return the column expression for each amount that a feed contributes to."""
    if feed is SALES:
        return {
            "our_sales": F.col("our_brand_sales"),
            "competitor_sales": F.col("competitor_brand_sales"),
        }
    if feed is EMAIL:
        return {"delivered": is_delivered(), "opened": is_opened()}
    if feed is CALLS:
        return {
            "planned_calls": F.when(is_planned_call(), F.col("planned_calls")),
            "actual_calls": F.when(is_actual_call(), F.col("actual_calls")),
        }
    return {"kol_rows": F.lit(1)}


def feed_activity(rows: DataFrame, feed: Feed) -> DataFrame:
    """Project rows with a non-null date to ``(hcp_id, day, feed, *AMOUNTS)``.

    Null and missing amounts default to 0.
    """
    feed_amounts = _amount_expressions(feed)
    amounts = (
        F.zeroifnull(feed_amounts.get(amount, F.lit(0)).cast(data_type)).alias(amount)
        for amount, data_type in AMOUNTS.items()
    )
    day = F.to_date(feed.date_column)
    return rows.filter(all_not_null(feed.date_column)).select(
        "hcp_id", day.alias("day"), F.lit(feed.label).alias("feed"), *amounts
    )


def union_activity_feeds(
    sales: DataFrame | None = None,
    email: DataFrame | None = None,
    calls: DataFrame | None = None,
    kol: DataFrame | None = None,
) -> DataFrame:
    """Union the `feed_activity` of the given feeds, dropping rows with a null ``hcp_id``."""
    inputs = zip((sales, email, calls, kol), ACTIVITY_FEEDS)
    activity = union_by_name(
        feed_activity(rows, feed) for rows, feed in inputs if rows is not None
    )
    return activity.filter(all_not_null("hcp_id"))


def get_contributing_activity(market: Market) -> DataFrame:
    """Union a market's activity feeds, skipping the many email events that affect no amount."""
    email = market.email.filter(is_delivered() | is_opened())
    return union_activity_feeds(market.sales, email, market.calls, market.kol)


def get_sales_and_contacts(market: Market) -> DataFrame:
    """Union a market's sales, email opens, actual calls and KOL events."""
    opens = market.email.filter(is_opened())
    actual_calls = market.calls.filter(is_actual_call())
    return union_activity_feeds(market.sales, opens, actual_calls, market.kol)


def sum_activity(activity: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum all amounts grouped by ``keys``. The result can be rolled up to a coarser grain."""
    return activity.groupBy(*keys).agg(*sum_columns(AMOUNTS))
