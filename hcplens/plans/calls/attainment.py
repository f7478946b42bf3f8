"""Call attainment: planned versus actual calls.

Planned and actual calls are separate records. Summing both in a single aggregation gives the same
result as a full outer join of the two sides, with one scan and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null, total
from hcplens.functions.labels import is_planned_call, is_actual_call
from hcplens.functions.measures import attainment
from hcplens.plans.timeline.bounds import CALL_MONTHS, Lookback
from hcplens.sources.schemas import CALLS, KOL, SALES
from hcplens.sources.tables import read_table, read_tables

SHORTFALL_RATIO = 0.7
MIN_STREAK_QUARTERS = 2
QUARTER_LABEL_PATTERN = r"\A([0-9]{4})-Q([1-4])\z"


def filter_planned_and_actual_calls(calls: DataFrame) -> DataFrame:
    """Keep planned and actual call records with a non-null ``hcp_id``."""
    return calls.filter(all_not_null("hcp_id") & (is_planned_call() | is_actual_call()))


def call_total_aggregates(period: str) -> list[Column]:
    """Return the ``planned_calls_<period>`` and ``actual_calls_<period>`` aggregate expressions.

    Each measure is summed only over records of the matching call type.
    """
    return [
        total("planned_calls", where=is_planned_call()).alias(
            f"planned_calls_{period}"
        ),
        total("actual_calls", where=is_actual_call()).alias(f"actual_calls_{period}"),
    ]


def with_attainment(quarterly_totals: DataFrame) -> DataFrame:
    """Add the attainment percentage and the shortfall flag to quarterly totals."""
    actual_col = "actual_calls_quarter"
    planned_col = "planned_calls_quarter"
    return quarterly_totals.withColumns(
        {
            "call_attainment_pct": attainment(actual_col, planned_col),
            "flag_below_70pct": F.col(actual_col)
            < F.col(planned_col) * SHORTFALL_RATIO,
        }
    )


def compute_quarterly_attainment(calls: DataFrame) -> DataFrame:
    """Compute call totals and attainment per HCP and source-provided quarter label.

    Planned and actual calls with a null quarter cannot be matched, so they stay on separate rows.
    """
    return with_attainment(
        filter_planned_and_actual_calls(calls)
        .withColumn("is_unlabelled_plan", F.isnull("call_quarter") & is_planned_call())
        .groupBy("hcp_id", "call_quarter", "is_unlabelled_plan")
        .agg(*call_total_aggregates("quarter"))
        .drop("is_unlabelled_plan")
    )


def compute_call_coverage(calls: DataFrame, lookback: Lookback) -> DataFrame:
    """Compute each HCP's call coverage ratio and attainment score over the lookback window."""
    return sum_calls_in_window(calls, lookback).withColumns(
        {
            "call_coverage_12m": attainment(
                "actual_calls_12m", "planned_calls_12m", full=1.0
            ),
            "call_attainment_score": attainment(
                "actual_calls_12m", "planned_calls_12m"
            ),
        }
    )


def sum_calls_in_window(calls: DataFrame, lookback: Lookback) -> DataFrame:
    """Sum planned and actual calls in the lookback window for each HCP that has either."""
    return (
        filter_planned_and_actual_calls(calls)
        .filter(lookback.covers("call_date", CALL_MONTHS))
        .groupBy("hcp_id")
        .agg(*call_total_aggregates("12m"))
    )


def find_shortfall_streaks(quarterly_attainment: DataFrame) -> DataFrame:
    """Find two or more consecutive shortfall quarters in `compute_quarterly_attainment` output."""
    year, quarter = (
        F.regexp_extract("call_quarter", QUARTER_LABEL_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    # Gaps and islands: quarter number minus row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("hcp_id").orderBy("quarter_no"))
    return (
        quarterly_attainment.withColumn("quarter_no", year * 4 + quarter)
        .filter(
            F.col("flag_below_70pct")
            & F.col("call_quarter").rlike(QUARTER_LABEL_PATTERN)
        )
        .withColumn("streak", F.col("quarter_no") - row_number)
        .groupBy("hcp_id", "streak")
        .agg(
            F.min("call_quarter").alias("first_quarter"),
            F.max("call_quarter").alias("last_quarter"),
            F.count("*").cast("int").alias("quarters"),
            F.sum("planned_calls_quarter").alias("planned_calls"),
            F.sum("actual_calls_quarter").alias("actual_calls"),
        )
        .filter(F.col("quarters") >= MIN_STREAK_QUARTERS)
        .drop("streak")
    )


def calls_quarter_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call plan attainment per HCP and quarter, flagging attainment below 70%."""
    return compute_quarterly_attainment(read_table(spark, data_dir, CALLS))


def calls_planned_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned calls per HCP and quarter."""
    planned_calls = read_table(spark, data_dir, CALLS).filter(is_planned_call())
    return compute_quarterly_attainment(planned_calls).select(
        "hcp_id", "call_quarter", "planned_calls_quarter"
    )


def calls_actual_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual calls per HCP and quarter."""
    actual_calls = read_table(spark, data_dir, CALLS).filter(is_actual_call())
    return compute_quarterly_attainment(actual_calls).select(
        "hcp_id", "call_quarter", "actual_calls_quarter"
    )


def call_shortfall_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each HCP's streaks of consecutive quarters below 70% call attainment."""
    return find_shortfall_streaks(calls_quarter_attainment(spark, data_dir))


def _read_calls(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Lookback]:
    calls, sales, kol = read_tables(spark, data_dir, CALLS, SALES, KOL)
    return calls, Lookback.of(sales, kol)


def call_coverage_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 12-month coverage per HCP with planned or actual calls, including off-roster HCPs."""
    return compute_call_coverage(*_read_calls(spark, data_dir))


def calls_planned_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned calls per HCP over the last 12 months."""
    calls, lookback = _read_calls(spark, data_dir)
    return compute_call_coverage(calls.filter(is_planned_call()), lookback).select(
        "hcp_id", "planned_calls_12m"
    )


def calls_actual_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual calls per HCP over the last 12 months."""
    calls, lookback = _read_calls(spark, data_dir)
    return compute_call_coverage(calls.filter(is_actual_call()), lookback).select(
        "hcp_id", "actual_calls_12m"
    )
