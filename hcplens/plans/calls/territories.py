"""Sales, calls and capacity by territory, accounting for HCP reassignments over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hcplens.functions.columns import any_row, all_not_null, sum_columns, total
from hcplens.functions.dates import date_literal
from hcplens.functions.labels import is_active, is_actual_call
from hcplens.functions.measures import sum_money
from hcplens.operators.joins import left_join_all, union_by_name
from hcplens.plans.calls.attainment import sum_calls_in_window
from hcplens.plans.promotion.activity import feed_activity
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.plans.timeline.bounds import CALL_MONTHS, Lookback
from hcplens.sources.schemas import (
    CALLS,
    KOL,
    ROSTER,
    SALES,
    SALES_REPS,
    TERRITORY_ASSIGNMENTS,
)
from hcplens.sources.tables import read_tables

_TERRITORY_METRICS = ("our_sales", "competitor_sales", "actual_calls")


def get_territory_changes(assignments: DataFrame) -> DataFrame:
    """Return each HCP's ``territory_id`` effective from each ``day``; null means unassigned.

    Same-day assignments are deduplicated by keeping the highest ``assignment_id``.
    """
    return (
        assignments.filter(all_not_null("hcp_id", "valid_from"))
        .groupBy("hcp_id", F.col("valid_from").alias("day"))
        .agg(F.max_by("territory_id", "assignment_id").alias("territory_id"))
    )


def get_territories_as_of(assignments: DataFrame, as_of_date: Column) -> DataFrame:
    """Return the ``territory_id`` in effect on ``as_of_date`` for each HCP assigned by then."""
    changes = get_territory_changes(assignments).filter(F.col("day") <= as_of_date)
    return changes.groupBy("hcp_id").agg(
        F.max_by("territory_id", "day").alias("territory_id")
    )


def attribute_to_territories(
    sales: DataFrame, calls: DataFrame, assignments: DataFrame, as_of_date: Column
) -> DataFrame:
    """Aggregate sales and calls per territory and quarter using point-in-time assignments.

    Our sales are also restated using the assignments in effect on ``as_of_date``. Rows with an
    unassigned or null HCP are attributed to the null territory. Activity is pre-aggregated to one
    row per HCP and day before being unioned and sorted with the territory changes.
    """
    activity = union_by_name(
        [
            feed_activity(sales, SALES),
            feed_activity(calls.filter(is_actual_call()), CALLS),
        ]
    )
    daily_activity = activity.groupBy("hcp_id", "day").agg(
        *sum_columns(_TERRITORY_METRICS),
        any_row(F.col("feed") == SALES.label).alias("sold"),
        any_row(all_not_null("hcp_id") & (F.col("our_sales") > 0)).alias("bought"),
    )
    # The struct distinguishes an unassignment (null field) from an activity row (null struct).
    changes = get_territory_changes(assignments).select(
        "hcp_id", "day", F.struct("territory_id").alias("move")
    )
    running_window = Window.partitionBy("hcp_id").orderBy("day")
    full_window = running_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    historical = F.last("move", ignorenulls=True).over(running_window)
    current = F.last(
        F.when(F.col("day") <= as_of_date, F.col("move")), ignorenulls=True
    ).over(full_window)

    is_restated = F.col("restated")
    territory = (
        F.when(is_restated, F.col("now")).otherwise(F.col("then")).alias("territory_id")
    )
    return (
        union_by_name([daily_activity, changes])
        .withColumns(
            {"then": historical["territory_id"], "now": current["territory_id"]}
        )
        .filter(F.isnull("move"))
        .groupBy(
            "hcp_id", "then", "now", F.trunc("day", "quarter").alias("quarter_start")
        )
        .agg(
            *sum_columns(_TERRITORY_METRICS),
            F.max("sold").alias("sold"),
            F.max("bought").alias("bought"),
        )
        .withColumn("restated", F.explode(F.lit([False, True])))
        .filter(F.col("sold") | ~is_restated)
        .groupBy(territory, "quarter_start")
        .agg(
            F.count_if(F.col("bought") & ~is_restated).alias("buyers"),
            sum_money("our_sales", ~is_restated).alias("our_sales"),
            sum_money("competitor_sales", ~is_restated).alias("competitor_sales"),
            total("actual_calls", ~is_restated).alias("actual_calls"),
            sum_money("our_sales", is_restated).alias("restated_our_sales"),
        )
    )


def territory_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly sales and calls by historical territory, and sales by current territory."""
    sales, calls, kol, assignments = read_tables(
        spark, data_dir, SALES, CALLS, KOL, TERRITORY_ASSIGNMENTS
    )
    as_of_date = date_literal(Lookback.of(sales, kol).ref_date)
    return attribute_to_territories(sales, calls, assignments, as_of_date)


def territory_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each territory's quarterly planned calls with rep capacity, to support realignment.

    Planned calls are averaged over the last 12 months for its currently assigned Active HCPs.
    ``utilisation`` is null when capacity is zero, as in a vacant territory. A negative capacity is
    a sentinel value and is treated as zero.
    """
    roster, sales, calls, kol, assignments, reps = read_tables(
        spark, data_dir, ROSTER, SALES, CALLS, KOL, TERRITORY_ASSIGNMENTS, SALES_REPS
    )
    lookback = Lookback.of(sales, kol)
    hcps = left_join_all(
        build_canonical_roster(roster).filter(is_active()),
        "hcp_id",
        get_territories_as_of(assignments, date_literal(lookback.ref_date)),
        sum_calls_in_window(calls, lookback),
    )
    return (
        union_by_name([hcps, reps.distinct()])
        .groupBy("territory_id")
        .agg(
            F.count("hcp_id").alias("active_hcps"),
            F.count("rep_id").alias("reps"),
            total(F.greatest("quarterly_capacity", F.lit(0))).alias("capacity"),
            (total("planned_calls_12m") / (CALL_MONTHS / 3)).alias("planned_calls"),
        )
        .withColumn("utilisation", F.try_divide("planned_calls", "capacity"))
    )
