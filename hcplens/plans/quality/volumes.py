"""Monitor weekly activity feed volumes to detect missing or duplicate loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null
from hcplens.functions.dates import date_literal, quarter_number, quarter_start
from hcplens.functions.text import ascii_lower
from hcplens.operators.joins import union_by_name
from hcplens.plans.promotion.activity import ACTIVITY_FEEDS
from hcplens.sources.schemas import CALLS, KOL, SALES, Feed
from hcplens.sources.tables import read_tables
from hcplens.workspace import materialise

# The baseline volume is a rolling median over non-empty periods, and needs a minimum history.
BASELINE_PERIODS = 14
MIN_BASELINE_PERIODS = 4

# The square root of a Poisson count has a standard deviation of about 0.5, regardless of its mean.
# The tolerance is four standard deviations, combined with a fraction of the expected square root
# to allow for seasonality and growth.
NOISE_TOLERANCE = 2.0
DRIFT_TOLERANCE = 0.2

# Duplicate rate allowed for any feed. A feed's baseline rate is used instead if it is higher.
NORMAL_DUPLICATE_RATE = 0.1

# Typical delay in weeks until a feed's data is complete, relative to the earliest-arriving feed.
EXPECTED_LAG_WEEKS = {SALES: 2, KOL: 3}

_EPOCH_MONDAY = "1970-01-05"


def monitor_weekly_volumes(
    feeds: Mapping[Feed, DataFrame], lag_weeks: Mapping[Feed, int] = EXPECTED_LAG_WEEKS
) -> DataFrame:
    """Return gap-filled volumes per series and week (from Monday), with a nullable ``alert``.

    Call plans arrive quarterly, so they form a separate series with one row for the week in which
    each quarter starts. ``volume`` is the row count, or the distinct event count for the KOL feed.
    A week is ``low`` if its volume is far below the baseline, and ``high`` if its volume or its
    number of exact duplicates is far above the baseline.

    Every series extends at least to the latest week expected to be complete, based on the other
    feeds. A final week that is not yet due is never flagged as low.
    """
    period_counts = materialise(
        union_by_name(
            _count_rows_by_period(df, feed, lag_weeks.get(feed, 0))
            for feed, df in feeds.items()
        )
        .withColumn("usual", _rolling_baseline(last=-1))
        .withColumn("usual_afterwards", _rolling_baseline(last=0))
        .withColumn("next_period", F.lead("period").over(_series_window()))
    )
    # The high-water mark excludes plans (future-dated) and low weeks (possibly outlier dates).
    is_low = F.coalesce(
        _anomaly_score("volume", F.col("usual.volume")) < -1, F.lit(False)
    )
    latest_day = (
        period_counts.filter(~_is_plan_series() & ~is_low)
        .agg(F.max("last_day"))
        .first()[0]
    )
    complete_until = F.date_sub(
        F.trunc(F.date_add(date_literal(latest_day), 1), "week"), 1
    )
    last_due_period = _period_index(F.date_sub(complete_until, 7 * F.col("lag_weeks")))

    is_gap = F.col("period") > F.col("filled_period")
    last_period = F.coalesce(
        F.col("next_period") - 1, F.greatest("filled_period", last_due_period)
    )
    count_columns = ("row_count", "repeated_rows", "volume")
    gap_filled = (
        period_counts.withColumnRenamed("period", "filled_period")
        .withColumn("period", F.explode(F.sequence("filled_period", last_period)))
        .withColumns(
            {name: F.when(is_gap, 0).otherwise(F.col(name)) for name in count_columns}
        )
        .withColumn(
            "usual", F.when(is_gap, F.col("usual_afterwards")).otherwise(F.col("usual"))
        )
    )

    is_due = all_not_null("next_period") | (F.col("period") <= last_due_period)
    expected_duplicates = F.col("row_count") * F.greatest(
        "usual.repeats", F.lit(NORMAL_DUPLICATE_RATE)
    )
    is_high = all_not_null("usual") & (
        (_anomaly_score("volume", F.col("usual.volume")) > 1)
        | (_anomaly_score("repeated_rows", expected_duplicates) > 1)
    )
    return gap_filled.select(
        "table_name",
        "series",
        _week_start().alias("week_start"),
        *count_columns,
        F.col("usual.volume").alias("usual_volume"),
        F.when(is_low & is_due, "low").when(is_high, "high").alias("alert"),
    )


def _count_rows_by_period(df: DataFrame, feed: Feed, lag_weeks: int) -> DataFrame:
    """Compute a feed's row count, duplicate count and volume per series and non-empty period."""
    series, volume = F.lit("rows"), F.sum("copies")
    if feed is CALLS:
        is_planned = ascii_lower(F.trim("record_type")) == "planned"
        series = F.when(is_planned, "plans").otherwise("visits")
    elif feed is KOL:
        series = F.lit("events")
        volume = F.count_distinct(F.struct("event_id"))
    day = F.to_date(feed.date_column)
    return (
        df.filter(all_not_null(feed.date_column))
        .groupBy(*feed.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("series", series)
        .groupBy("series", _period_index(day).alias("period"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            volume.alias("volume"),
            F.max(day).alias("last_day"),
        )
        .withColumns({"table_name": F.lit(feed.name), "lag_weeks": F.lit(lag_weeks)})
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy("table_name", "series").orderBy("period")


def _is_plan_series() -> Column:
    return F.col("series") == "plans"


def _period_index(day: Column) -> Column:
    """Return the sequential week index of ``day``, or its quarter index for call plans."""
    week = F.floor(F.datediff(day, F.lit(_EPOCH_MONDAY)) / 7).cast("int")
    return F.when(_is_plan_series(), quarter_number(day)).otherwise(week)


def _week_start() -> Column:
    period = F.col("period")
    return F.when(_is_plan_series(), F.trunc(quarter_start(period), "week")).otherwise(
        F.date_add(F.lit(_EPOCH_MONDAY), 7 * period)
    )


def _rolling_baseline(last: int) -> Column:
    """Return the median volume and duplicate rate over a window ending at row offset ``last``."""
    window = _series_window().rowsBetween(last - BASELINE_PERIODS + 1, last)
    duplicate_rate = F.col("repeated_rows") / F.col("row_count")
    baseline = F.struct(
        F.percentile("volume", 0.5).over(window).alias("volume"),
        F.percentile(duplicate_rate, 0.5).over(window).alias("repeats"),
    )
    return F.when(F.count("*").over(window) >= MIN_BASELINE_PERIODS, baseline)


def _anomaly_score(count_column: str, expected: Column) -> Column:
    """Return the signed deviation from ``expected`` on a square-root scale, in tolerance units."""
    sqrt_expected = F.sqrt(expected)
    return (F.sqrt(count_column) - sqrt_expected) / F.hypot(
        F.lit(NOISE_TOLERANCE), DRIFT_TOLERANCE * sqrt_expected
    )


def feed_weekly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly volumes per activity feed, flagging likely missing or duplicate loads."""
    feeds = read_tables(spark, data_dir, *ACTIVITY_FEEDS)
    return monitor_weekly_volumes(dict(zip(ACTIVITY_FEEDS, feeds)))
