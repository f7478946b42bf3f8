"""What-if analysis of how personas would change if known data quality issues were fixed.

The measures behind the scores are additive, so ids are remapped after aggregating per id. This
avoids joining raw rows to an id mapping.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import sum_columns
from hcplens.functions.labels import CALL_TYPES, EMAIL_STATUSES
from hcplens.functions.text import canonicalize_label
from hcplens.operators.joins import left_join_all, hot_keys, lookup_join, union_by_name
from hcplens.plans.persona.rules import SALES_SCORE, SCORES
from hcplens.plans.persona.scorecard import (
    MEASURES,
    aggregate_feed_measures,
    join_measures,
    score_measures,
)
from hcplens.plans.quality.audits import match_to_roster
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.plans.roster.duplicates import resolve_identities
from hcplens.plans.timeline.bounds import Lookback
from hcplens.sources.tables import Market, read_market
from hcplens.workspace import run_concurrently


def score_resolved_identities(market: Market) -> DataFrame:
    """Return each id's sales score and persona before and after identity resolution.

    A master record takes the earliest join date and the summed measures of its cluster. Sales
    quantiles are recomputed over the master records.
    """
    lookback = Lookback.of(market.sales, market.kol)
    cluster_columns = ["master_hcp_id", "cluster_size"]
    hcps = build_canonical_roster(market.roster).join(
        resolve_identities(market.roster), "hcp_id"
    )
    id_scores = score_measures(
        join_measures(hcps, market, lookback, cluster_columns), lookback.ref_date
    )

    earliest_join_date = F.min("join_date").alias("join_date")
    master_measures = id_scores.groupBy("master_hcp_id").agg(
        earliest_join_date, *sum_columns(MEASURES)
    )
    rename_map = {column: f"merged_{column}" for column in (SALES_SCORE, "persona")}
    master_scores = score_measures(master_measures, lookback.ref_date).select(
        "master_hcp_id", *rename_map
    )
    return lookup_join(
        id_scores.select("hcp_id", *cluster_columns, *rename_map),
        master_scores.withColumnsRenamed(rename_map),
        ["master_hcp_id"],
        hot=hot_keys(id_scores, ["master_hcp_id"]),
    )


def compute_cleansed_measures(market: Market, lookback: Lookback) -> DataFrame:
    """Compute `MEASURES` per roster id after deduplicating email events and fixing labels and ids.

    Only case and padding errors in labels and ids are corrected.
    """
    status = canonicalize_label("activity_status", EMAIL_STATUSES)
    cleansed = replace(
        market,
        email=market.email.distinct().withColumn("activity_status", status),
        calls=market.calls.withColumn(
            "record_type", canonicalize_label("record_type", CALL_TYPES)
        ),
    )
    measures = union_by_name(aggregate_feed_measures(cleansed, lookback)).select(
        "hcp_id", *MEASURES
    )
    resolved_id = F.when(F.col("on_roster"), F.col("hcp_id")).otherwise(
        F.col("likely_hcp_id")
    )
    matched = match_to_roster(measures, market.roster)
    return matched.groupBy(resolved_id.alias("hcp_id")).agg(*sum_columns(MEASURES))


def compute_cleansing_impact(market: Market) -> DataFrame:
    """Return HCPs whose persona changes under `compute_cleansed_measures`, with score deltas."""
    lookback = Lookback.of(market.sales, market.kol)
    hcps = build_canonical_roster(market.roster).select("hcp_id", "join_date")
    score = partial(score_measures, ref_date=lookback.ref_date)
    baseline, cleansed = run_concurrently(
        hcps.sparkSession,
        partial(score, join_measures(hcps, market, lookback)),
        partial(
            score,
            left_join_all(hcps, "hcp_id", compute_cleansed_measures(market, lookback)),
        ),
    )
    rename_map = {column: f"cleansed_{column}" for column in ("persona", *SCORES)}
    score_deltas = (
        (F.col(rename_map[name]) - F.col(name)).alias(f"{name}_change")
        for name in SCORES
    )
    return (
        baseline.join(
            cleansed.select("hcp_id", *rename_map).withColumnsRenamed(rename_map),
            "hcp_id",
        )
        .filter("persona != cleansed_persona")
        .select("hcp_id", "persona", "cleansed_persona", *score_deltas)
    )


def persona_merged_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare personas before and after merging duplicate ids, to find misclassified HCPs."""
    return score_resolved_identities(read_market(spark, data_dir))


def persona_cleansing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return HCPs whose persona changes after data cleansing, to help prioritise fixes."""
    return compute_cleansing_impact(read_market(spark, data_dir))
