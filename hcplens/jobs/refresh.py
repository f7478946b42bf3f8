"""Refresh the published personas and emit only the changes to downstream systems."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.jobs.roster_changes import apply_roster_updates
from hcplens.jobs.sales_changes import apply_sales_restatements
from hcplens.plans.persona.scorecard import join_measures, score_market, score_measures
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.plans.timeline.bounds import Lookback, SalesCalendar, compute_date_bounds
from hcplens.sources.schemas import FEEDS, ROSTER_UPDATES, SALES_RESTATEMENTS
from hcplens.sources.stored import AppendTable, KeyedTable
from hcplens.sources.tables import Market, read_tables
from hcplens.workspace import new_run_dir, run_concurrently

PUBLISHED_SCHEMA = "hcp_id string, sales_score int, persona string"
CHANGES_SCHEMA = (
    "hcp_id string, change_type string, old_sales_score int, new_sales_score int,"
    " old_persona string, new_persona string"
)

_PUBLISHED_COLUMNS = ("sales_score", "persona")


def score_corrected(
    market: Market, updates: DataFrame, restatements: DataFrame
) -> DataFrame:
    """Score a market after applying roster updates and sales restatements."""
    corrected = replace(
        market, sales=apply_sales_restatements(market.sales, restatements)
    )
    # The reference date only requires restating older sales if the entire latest week was deleted.
    latest_df = corrected.sales.filter(
        F.col("week_start") >= SalesCalendar.of(market.sales).last
    )
    bounds = compute_date_bounds(latest_df, market.kol).first()
    if bounds.max_week is None:
        bounds = compute_date_bounds(corrected.sales, market.kol).first()
    hcps_df = apply_roster_updates(build_canonical_roster(market.roster), updates)
    measures_df = join_measures(hcps_df, corrected, Lookback(bounds.ref_date))
    return score_measures(measures_df, bounds.ref_date)


def diff_personas(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two snapshots of sales scores and personas into inserts, deletes and updates."""

    def nest_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select("hcp_id", F.struct(*_PUBLISHED_COLUMNS).alias(alias))

    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    value_cols = (
        F.col(side)[column].alias(f"{side}_{column}")
        for column in _PUBLISHED_COLUMNS
        for side in ("old", "new")
    )
    return (
        nest_values(old_df, "old")
        .join(nest_values(new_df, "new"), "hcp_id", "full")
        .filter(~F.equal_null("old", "new"))
        .select("hcp_id", change_type.alias("change_type"), *value_cols)
    )


def apply_changes(published_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Merge ``changes_df`` into ``published_df``. The merge is idempotent."""
    upserts_df = changes_df.filter("change_type != 'delete'").select(
        "hcp_id",
        *(F.col(f"new_{column}").alias(column) for column in _PUBLISHED_COLUMNS),
    )
    return published_df.join(changes_df, "hcp_id", "left_anti").unionByName(upserts_df)


class PublishedPersonas:
    """The persona table published to downstream systems, and its change log."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = KeyedTable(
            spark, f"{base_dir}/published", PUBLISHED_SCHEMA, ["hcp_id"]
        )
        self.changes = AppendTable(spark, f"{base_dir}/changes", CHANGES_SCHEMA)

    def refresh(self, refresh_id: str, scored_df: DataFrame) -> DataFrame:
        """Update the table to match ``scored_df`` and return the applied changes.

        Changes are logged before they are merged, so rerunning a completed or interrupted refresh
        with the same ``refresh_id`` returns the same changes and merges them exactly once.
        """
        self.changes.append(refresh_id, diff_personas(self.table.read(), scored_df))
        changes_df = self.changes.read_deliveries(refresh_id)
        self.table.replace(refresh_id, apply_changes(self.table.read(), changes_df))
        return changes_df


def persona_refresh_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: str = "refresh",
) -> DataFrame:
    """Return the sales score and persona changes caused by roster updates and sales restatements.

    The first run in an ``output_dir`` publishes the uncorrected personas as a baseline. Score
    thresholds are recomputed, so an HCP can change without appearing in any update or restatement.
    Use a unique ``refresh`` name for each subsequent refresh of the same directory.
    """
    *feed_dfs, updates, restatements = read_tables(
        spark, data_dir, *FEEDS, ROSTER_UPDATES, SALES_RESTATEMENTS
    )
    market = Market(*feed_dfs)
    published = PublishedPersonas(
        spark, output_dir or new_run_dir(spark, "persona_refresh")
    )

    def publish_baseline() -> None:
        if not published.table.deliveries():
            published.table.replace("uncorrected", score_market(market))

    _, corrected_df = run_concurrently(
        spark, publish_baseline, partial(score_corrected, market, updates, restatements)
    )
    return published.refresh(refresh, corrected_df)
