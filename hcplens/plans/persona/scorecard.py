"""Compute four scores and a persona per HCP from the five input feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.dates import date_literal
from hcplens.functions.measures import attainment
from hcplens.functions.scores import SALES_BUCKETS, score_by_attendance, score_by_cuts
from hcplens.operators.joins import left_join_all
from hcplens.operators.quantiles import exact_quantiles
from hcplens.plans.calls.attainment import compute_call_coverage, sum_calls_in_window
from hcplens.plans.email.engagement import count_events_by_status
from hcplens.plans.kol.features import build_kol_features
from hcplens.plans.persona.rules import (
    CALL_SCORE,
    EMAIL_SCORE,
    KOL_SCORE,
    SALES_SCORE,
    SCORES,
    STANDARD_RULES,
    RuleSet,
)
from hcplens.plans.roster.canonical import build_canonical_roster, has_joined_by
from hcplens.plans.sales.features import SALES_TOTAL, build_sales_features
from hcplens.plans.timeline.bounds import ACTIVITY_MONTHS, CALL_MONTHS, Lookback
from hcplens.sources.schemas import CALLS, KOL, ROSTER, SALES
from hcplens.sources.tables import Market, read_market, read_tables
from hcplens.workspace import materialise

# Aggregates used to compute the four scores: name -> (summed column, lookback in months).
MEASURES = {
    SALES_TOTAL: ("our_sales", ACTIVITY_MONTHS),
    "delivered": ("delivered", ACTIVITY_MONTHS),
    "opened": ("opened", ACTIVITY_MONTHS),
    "kol_count_24m": ("kol_rows", ACTIVITY_MONTHS),
    "planned_calls_12m": ("planned_calls", CALL_MONTHS),
    "actual_calls_12m": ("actual_calls", CALL_MONTHS),
}

PERSONA_COLUMNS = ("hcp_id", SALES_TOTAL, *SCORES, "tenure_days", "persona")

DEFAULT_AS_OF = date(2024, 12, 31)
CENT_DECIMALS = 2


def score_market(
    market: Market,
    keep: Sequence[str] = (),
    as_of: date | None = None,
    rulebook: RuleSet = STANDARD_RULES,
    decimals: int = CENT_DECIMALS,
) -> DataFrame:
    """Score every HCP in a market and assign a persona.

    ``keep`` lists extra roster attributes or sales features to include in the output. If ``as_of``
    is set, activity and HCPs who joined after that date are excluded. Sales totals are rounded to
    ``decimals`` places for both ranking and output.
    """
    hcps = build_canonical_roster(market.roster)
    if as_of:
        lookback = Lookback(as_of, closed=True)
        hcps = hcps.filter(has_joined_by(date_literal(as_of)))
    else:
        lookback = Lookback.of(market.sales, market.kol)
    measures = join_measures(hcps, market, lookback, keep)
    return score_measures(measures, lookback.ref_date, rulebook, decimals)


def aggregate_feed_measures(market: Market, lookback: Lookback) -> list[DataFrame]:
    """Aggregate each activity feed to one row per id. Together the results cover all `MEASURES`."""
    return [
        build_sales_features(market.sales, lookback),
        count_events_by_status(market.email, lookback),
        build_kol_features(market.kol, lookback),
        sum_calls_in_window(market.calls, lookback),
    ]


def join_measures(
    hcps: DataFrame, market: Market, lookback: Lookback, keep: Sequence[str] = ()
) -> DataFrame:
    """Left join `MEASURES` onto ``hcps``, keeping ``join_date``. Unmatched measures are null."""
    joined = left_join_all(hcps, "hcp_id", *aggregate_feed_measures(market, lookback))
    return joined.select("hcp_id", "join_date", *keep, *MEASURES)


def score_measures(
    measures: DataFrame,
    ref_date: date,
    rulebook: RuleSet = STANDARD_RULES,
    decimals: int = CENT_DECIMALS,
) -> DataFrame:
    """Add scores and personas, given one row per HCP with ``join_date`` and `MEASURES`.

    The sales score depends on quantiles over all HCPs, so the input is materialised once to avoid
    rescanning the feeds for the quantiles and for each downstream action.
    """
    materialised = materialise_measures(measures, decimals)
    cut_points = exact_quantiles(materialised, SALES_TOTAL, SALES_BUCKETS)
    return rulebook.apply(with_scores(materialised, date_literal(ref_date), cut_points))


def materialise_measures(
    measures: DataFrame, decimals: int = CENT_DECIMALS
) -> DataFrame:
    """Materialise `MEASURES` with nulls set to 0. Round sales so equal totals compare equal."""
    return materialise(
        measures.fillna(0).withColumn(SALES_TOTAL, F.round(SALES_TOTAL, decimals))
    )


def with_scores(
    measures: DataFrame, ref_date: Column, cut_points: Sequence[float | Column]
) -> DataFrame:
    """Add the four scores and ``tenure_days``, given the sales quantile cut points."""
    return measures.withColumns(
        {
            SALES_SCORE: score_by_cuts(SALES_TOTAL, cut_points),
            EMAIL_SCORE: attainment("opened", "delivered"),
            CALL_SCORE: attainment("actual_calls_12m", "planned_calls_12m"),
            KOL_SCORE: score_by_attendance("kol_count_24m"),
            "tenure_days": F.datediff(ref_date, "join_date"),
        }
    )


def persona_scorecard(
    spark: SparkSession, data_dir: str, rulebook: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return each HCP's persona with its scores, low-score count and matched rule, for auditing."""
    return score_market(read_market(spark, data_dir), rulebook=rulebook).select(
        "hcp_id",
        SALES_TOTAL,
        *SCORES,
        "tenure_days",
        "low_flags_sum",
        "rule_no",
        "persona",
    )


def persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table from ``hcp_id`` to persona."""
    return score_market(read_market(spark, data_dir)).select("hcp_id", "persona")


def tenure_low_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each HCP's tenure and low-score count, which also gives early warning for new HCPs."""
    return score_market(read_market(spark, data_dir)).select(
        "hcp_id", "tenure_days", "low_flags_sum"
    )


def persona_as_of(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return point-in-time scores and personas, using data up to and including ``as_of``."""
    return score_market(read_market(spark, data_dir), as_of=as_of).select(
        *PERSONA_COLUMNS
    )


def kol_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each HCP's KOL score. HCPs who attended no events score 0."""
    roster, sales, kol = read_tables(spark, data_dir, ROSTER, SALES, KOL)
    return (
        left_join_all(
            build_canonical_roster(roster),
            "hcp_id",
            build_kol_features(kol, Lookback.of(sales, kol)),
        )
        .fillna(0)
        .select(
            "hcp_id",
            "kol_count_24m",
            score_by_attendance("kol_count_24m").alias(KOL_SCORE),
        )
    )


def call_attainment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each HCP's call score. HCPs with no planned or actual calls score 0."""
    roster, sales, calls, kol = read_tables(spark, data_dir, ROSTER, SALES, CALLS, KOL)
    return (
        left_join_all(
            build_canonical_roster(roster),
            "hcp_id",
            compute_call_coverage(calls, Lookback.of(sales, kol)),
        )
        .fillna(0)
        .select("hcp_id", "planned_calls_12m", "actual_calls_12m", CALL_SCORE)
    )
