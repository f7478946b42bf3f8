"""Wide feature table with one row per HCP.

Each feed is aggregated to one row per HCP before joining. All inputs are then already partitioned
by ``hcp_id``, so the joins need no extra shuffle and hot keys cause no join skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hcplens.operators.joins import left_join_all
from hcplens.plans.calls.attainment import compute_call_coverage
from hcplens.plans.email.engagement import build_email_features
from hcplens.plans.kol.features import build_kol_features
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.plans.sales.features import build_sales_features
from hcplens.plans.timeline.bounds import Lookback
from hcplens.sources.tables import Market, read_market

FEATURE_COLUMNS = (
    "hcp_id",
    "hcp_name",
    "specialty",
    "join_date",
    "status",
    "total_our_sales_24m",
    "total_competitor_sales_24m",
    "avg_weekly_our_sales_24m",
    "sales_volatility_24m",
    "last_sale_date",
    "email_engagement_score",
    "last_email_open",
    "kol_count_24m",
    "last_kol_event_date",
    "actual_calls_12m",
    "planned_calls_12m",
    "call_coverage_12m",
)


def join_features(market: Market, lookback: Lookback | None = None) -> DataFrame:
    """Left join each feed's features onto the canonical roster, leaving missing features null."""
    lookback = lookback or Lookback.of(market.sales, market.kol)
    return left_join_all(
        build_canonical_roster(market.roster),
        "hcp_id",
        build_sales_features(market.sales, lookback),
        build_email_features(market.email, lookback),
        build_kol_features(market.kol, lookback),
        compute_call_coverage(market.calls, lookback),
    ).select(*FEATURE_COLUMNS)


def feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features with nulls preserved, to distinguish "no activity" from "measured as 0"."""
    return join_features(read_market(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features for scoring and modelling: numeric nulls become 0, null dates stay null."""
    return feature_join(spark, data_dir).fillna(0)
