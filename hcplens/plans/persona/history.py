"""Quarter-end snapshots of scores and personas, computed in one pass over the feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hcplens.functions.columns import total
from hcplens.functions.dates import (
    date_literal,
    get_quarter_ends,
    quarter_number,
    date_to_quarter_number,
)
from hcplens.functions.scores import SALES_BUCKETS
from hcplens.operators.joins import union_by_name
from hcplens.operators.quantiles import exact_quantiles_by_group
from hcplens.plans.persona.rules import SCORES, STANDARD_RULES, RuleSet
from hcplens.plans.persona.scorecard import MEASURES, materialise_measures, with_scores
from hcplens.plans.promotion.activity import get_contributing_activity, sum_activity
from hcplens.plans.roster.canonical import build_canonical_roster, has_joined_by
from hcplens.plans.sales.features import SALES_TOTAL
from hcplens.plans.timeline.bounds import ACTIVITY_MONTHS, compute_date_bounds
from hcplens.sources.tables import Market, read_market, create_small_dataframe

HISTORY_COLUMNS = ("as_of_date", "hcp_id", *SCORES, "tenure_days", "persona")


def get_snapshot_dates(market: Market) -> list[date]:
    """Return the quarter ends from the first sales date through the as-of date."""
    bounds = compute_date_bounds(market.sales, market.kol).first()
    return get_quarter_ends(bounds.min_week, bounds.ref_date) if bounds.min_week else []


def score_snapshots(
    market: Market, snapshot_dates: Sequence[date], rulebook: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Compute point-in-time scores and personas for each quarter end in ``snapshot_dates``."""
    invalid_dates = [
        str(day) for day in snapshot_dates if not get_quarter_ends(day, day)
    ]
    if invalid_dates:
        raise ValueError(
            f"snapshots are taken at quarter ends, not on {', '.join(invalid_dates)}"
        )
    measures = materialise_measures(_compute_snapshot_measures(market, snapshot_dates))
    # Safe to broadcast: one row per quarter end, so at most 40,000 over the full date range.
    quantiles = F.broadcast(
        exact_quantiles_by_group(measures, "as_of_date", SALES_TOTAL, SALES_BUCKETS)
    )
    cut_points = [F.col("cuts")[i] for i in range(SALES_BUCKETS - 1)]
    scored = with_scores(
        measures.join(quantiles, "as_of_date"), F.col("as_of_date"), cut_points
    )
    return rulebook.apply(scored).select(*HISTORY_COLUMNS)


def _time_bucket(date_column: str) -> Column:
    """Return a date's bucket index. Each quarter has two: all but its last day, then its last day.

    A window ending on a quarter end also starts on one (inclusive), so it never splits a bucket.
    """
    return quarter_number(date_column) + quarter_number(F.date_add(date_column, 1))


def _last_quarter_in_window(months: int) -> Column:
    """Return the last quarter whose lookback of ``months`` includes the time bucket ``piece``."""
    return F.shiftright(F.col("piece") - 1, 1) + months // 3


def _compute_snapshot_measures(
    market: Market, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute each HCP's lookback window totals at every snapshot on or after its join date.

    Activity is pre-aggregated to two rows per HCP and quarter. After the last shuffle, each row is
    exploded to only the quarter ends whose windows include it.
    """
    min_date, max_date = (
        date_literal(agg_fn(snapshot_dates, default=None)) for agg_fn in (min, max)
    )
    activity = get_contributing_activity(market).filter(
        F.col("day").between(F.add_months(min_date, -ACTIVITY_MONTHS), max_date)
    )
    bucket_totals = sum_activity(activity, "hcp_id", _time_bucket("day").alias("piece"))
    roster = build_canonical_roster(market.roster).select("hcp_id", "join_date")

    # Roster rows have a null piece, activity rows a null join_date; greatest and least skip nulls.
    first_quarter = F.greatest(
        quarter_number(min_date), quarter_number("join_date"), F.shiftright("piece", 1)
    )
    last_quarter = F.least(
        quarter_number(max_date), _last_quarter_in_window(ACTIVITY_MONTHS)
    )
    snapshot_quarters = create_small_dataframe(
        roster.sparkSession,
        [(date_to_quarter_number(day), day) for day in set(snapshot_dates)],
        "quarter int, as_of_date date",
    )
    totals = (
        total(amount, where=F.col("quarter") <= _last_quarter_in_window(months)).alias(
            measure
        )
        for measure, (amount, months) in MEASURES.items()
    )
    on_roster = F.max(F.isnull("piece")).alias("on_roster")
    return (
        union_by_name([roster.filter(has_joined_by(max_date)), bucket_totals])
        .repartition("hcp_id")
        .withColumn("quarter", F.explode(F.sequence(first_quarter, last_quarter)))
        .join(F.broadcast(snapshot_quarters), "quarter")
        .groupBy("hcp_id", "as_of_date")
        .agg(on_roster, F.max("join_date").alias("join_date"), *totals)
        .filter("on_roster")
        .drop("on_roster")
    )


def previous_snapshot_value(column: str | Column) -> Column:
    """Return the HCP's value at the previous snapshot, or null if it had not yet joined."""
    return F.lag(column).over(Window.partitionBy("hcp_id").orderBy("as_of_date"))


def count_transitions(history: DataFrame, first_snapshot: date | None) -> DataFrame:
    """Count HCPs for each persona transition between consecutive snapshots."""
    from_persona_total = F.sum("hcps").over(
        Window.partitionBy("as_of_date", "from_persona")
    )
    return (
        history.withColumn("from_persona", previous_snapshot_value("persona"))
        .filter(F.col("as_of_date") > date_literal(first_snapshot))
        .groupBy("as_of_date", "from_persona", F.col("persona").alias("to_persona"))
        .agg(F.count("*").alias("hcps"))
        .withColumn("share_of_from", F.col("hcps") / from_persona_total)
    )


def persona_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly persona transitions; new HCPs have a null ``from_persona``."""
    market = read_market(spark, data_dir)
    snapshot_dates = get_snapshot_dates(market)
    return count_transitions(
        score_snapshots(market, snapshot_dates), min(snapshot_dates, default=None)
    )
