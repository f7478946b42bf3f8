"""Incremental HCP persona scoring over the four streaming activity feeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import alias_columns, any_of, sum_columns
from hcplens.functions.dates import date_literal
from hcplens.operators.joins import left_join_all, union_by_name
from hcplens.plans.persona.scorecard import MEASURES, PERSONA_COLUMNS, score_measures
from hcplens.plans.promotion.activity import (
    ACTIVITY_FEEDS,
    AMOUNTS,
    feed_activity,
    sum_activity,
)
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.plans.timeline.bounds import (
    ACTIVITY_MONTHS,
    CALL_MONTHS,
    Lookback,
    compute_date_bounds,
)
from hcplens.sources.schemas import KOL, ROSTER, SALES
from hcplens.sources.stored import DAY, MONTH, AppendTable, KeyedTable, with_month
from hcplens.sources.tables import read_table
from hcplens.streaming.deliveries import process_available_batches, read_all_deliveries
from hcplens.workspace import materialise, new_run_dir, run_concurrently

PERSONA_SCHEMA = (
    "hcp_id string, total_our_sales_24m double, sales_score int, email_engagement_score double,"
    " call_attainment_score double, kol_score int, tenure_days int, persona string"
)
_DAILY_SCHEMA = f"hcp_id string, {DAY} date, {MONTH} date, feed string, " + ", ".join(
    f"{amount_col} {AMOUNTS[amount_col]}" for amount_col, _ in MEASURES.values()
)

# Fractional totals use decimals so that retracting a day leaves no rounding error. Daily amounts
# that are too large or NaN are summed separately as doubles in the measure's overflow column.
_EXACT, _EXACT_LIMIT = "decimal(38, 18)", 1e13
_OVERFLOWS = {
    measure: f"{measure}_overflow"
    for measure, (amount_col, _) in MEASURES.items()
    if AMOUNTS[amount_col] == "double"
}
_SUM_TYPES = {
    **{measure: _EXACT if measure in _OVERFLOWS else "bigint" for measure in MEASURES},
    **dict.fromkeys(_OVERFLOWS.values(), "double"),
}
_TOTALS_SCHEMA = (
    "hcp_id string, week_start date, event_date date, ref_date date, "
    + ", ".join(f"{name} {data_type}" for name, data_type in _SUM_TYPES.items())
)


class IncrementalPersonaScorer:
    """Maintain daily totals, lookback window totals and personas for each HCP.

    Each batch is added to the window totals. If it advances the as-of date, expired days are
    subtracted, reading only the months that contain them. Raw rows are never read twice.
    Any batch can shift the sales thresholds, so all HCPs are rescored from their window totals.
    """

    def __init__(self, spark: SparkSession, output_dir: str, hcps: DataFrame) -> None:
        self._daily = AppendTable(spark, f"{output_dir}/daily_activity", _DAILY_SCHEMA)
        self._totals = KeyedTable(
            spark, f"{output_dir}/window_totals", _TOTALS_SCHEMA, ["hcp_id"]
        )
        self._personas = KeyedTable(
            spark, f"{output_dir}/personas", PERSONA_SCHEMA, ["hcp_id"]
        )
        self._hcps = materialise(hcps.select("hcp_id", "join_date"))

    def add(self, delivery_id: str, activity: DataFrame) -> None:
        """Ingest one delivery of `feed_activity` rows and refresh the personas."""
        # A sales row without an HCP or an amount can still move the as-of date.
        has_nonzero_amount = any_of(
            F.col(amount_col) != 0 for amount_col, _ in MEASURES.values()
        )
        relevant = activity.filter((F.col("feed") == SALES.label) | has_nonzero_amount)
        self._daily.append(
            delivery_id, with_month(sum_activity(relevant, "hcp_id", DAY, "feed"), DAY)
        )
        lookback = self._update_totals(delivery_id)
        totals = self._totals.read().withColumns(
            {
                name: F.col(name).cast("double") + F.col(overflow)
                for name, overflow in _OVERFLOWS.items()
            }
        )
        measures = left_join_all(
            self._hcps, "hcp_id", totals.select("hcp_id", *MEASURES)
        )
        scored = score_measures(measures, lookback.ref_date)
        self._personas.replace(delivery_id, scored.select(*PERSONA_COLUMNS))

    def read(self) -> DataFrame:
        """Return the personas as of the last completed delivery."""
        return self._personas.read()

    def _update_totals(self, delivery_id: str) -> Lookback:
        """Apply a stored delivery to the window totals, recording the date bounds on each row."""
        totals = self._totals.read()
        previous = totals.first()
        new_daily = (
            self._daily.read_deliveries(delivery_id) if previous else self._daily.read()
        )
        dates = union_by_name([totals.limit(1), _to_feed_dates(new_daily)])
        bounds = compute_date_bounds(dates, dates).first()
        lookback = Lookback(bounds.ref_date)

        overflowed = totals.filter(
            any_of(F.col(overflow) != 0 for overflow in _OVERFLOWS.values())
        )
        if previous and previous.ref_date == bounds.ref_date:
            amounts = union_by_name(
                [totals, _compute_window_additions(new_daily, lookback)]
            )
        elif previous and previous.ref_date < bounds.ref_date and overflowed.isEmpty():
            previous_lookback = Lookback(previous.ref_date)
            retractions = _compute_window_retractions(
                self._daily.read(), previous_lookback, lookback
            )
            amounts = union_by_name(
                [
                    totals,
                    _compute_window_additions(new_daily, previous_lookback),
                    retractions,
                ]
            )
        else:
            amounts = _compute_window_additions(self._daily.read(), lookback)
        updated = amounts.groupBy("hcp_id").agg(
            *sum_columns(_SUM_TYPES),
            date_literal(bounds.max_week).alias(SALES.date_column),
            date_literal(bounds.max_kol_date).alias(KOL.date_column),
            date_literal(bounds.ref_date).alias("ref_date"),
        )
        self._totals.replace(delivery_id, updated)
        return lookback


def _to_feed_dates(daily: DataFrame) -> DataFrame:
    """Select the sales and KOL dates, which set the as-of date, under their source column names."""
    return daily.select(
        *(
            F.when(F.col("feed") == feed.label, F.col(DAY)).alias(feed.date_column)
            for feed in (SALES, KOL)
        )
    )


def _compute_window_additions(daily: DataFrame, lookback: Lookback) -> DataFrame:
    """Return the deltas that the daily totals add to the lookback windows."""
    return _to_signed_deltas(
        daily, lambda months: _is_on_or_after(lookback.start(months)), sign=1
    )


def _compute_window_retractions(
    daily: DataFrame, previous: Lookback, current: Lookback
) -> DataFrame:
    """Return the deltas that retract days expiring between ``previous`` and ``current``."""

    def is_expired(months: int) -> Column:
        start = current.start(months)
        return (
            _is_on_or_after(previous.start(months))
            & (F.col(MONTH) < start)
            & (F.col(DAY) < start)
        )

    return _to_signed_deltas(daily, is_expired, sign=-1)


def _is_on_or_after(start: Column) -> Column:
    return (F.col(MONTH) >= F.trunc(start, "month")) & (F.col(DAY) >= start)


def _to_signed_deltas(
    daily: DataFrame, predicate: Callable[[int], Column], sign: int
) -> DataFrame:
    """Return signed deltas to the `_SUM_TYPES` columns for rows matching ``predicate(months)``."""
    deltas = {}
    for measure, (amount_col, months) in MEASURES.items():
        deltas[measure] = delta = F.when(
            predicate(months), sign * F.col(amount_col)
        ).otherwise(0)
        if measure in _OVERFLOWS:
            fits_decimal = F.abs(delta) < _EXACT_LIMIT
            deltas[measure] = F.when(fits_decimal, delta).otherwise(0.0).cast(_EXACT)
            deltas[_OVERFLOWS[measure]] = F.when(fits_decimal, 0.0).otherwise(delta)
    filtered = daily.filter(predicate(ACTIVITY_MONTHS) | predicate(CALL_MONTHS))
    return filtered.select("hcp_id", *alias_columns(deltas))


def stream_personas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh every HCP's scores and persona with each batch of sales, email, calls and events."""
    output_dir = output_dir or new_run_dir(spark, "stream_personas")
    hcps = build_canonical_roster(read_table(spark, data_dir, ROSTER))
    scorer, feeds = run_concurrently(
        spark,
        partial(IncrementalPersonaScorer, spark, output_dir, hcps),
        partial(read_all_deliveries, spark, data_dir, ACTIVITY_FEEDS, output_dir),
    )
    process_available_batches(
        union_by_name(map(feed_activity, feeds, ACTIVITY_FEEDS)), output_dir, scorer.add
    )
    return scorer.read()
