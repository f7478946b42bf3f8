"""Extract, sessionise and measure the reach of HCP touches: calls, email opens and KOL events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null
from hcplens.functions.labels import is_opened, is_actual_call
from hcplens.operators.joins import union_by_name
from hcplens.sources.schemas import CALLS, EMAIL, KOL
from hcplens.sources.tables import read_tables

TOUCH_KINDS = ("call", "email", "kol")
EPISODE_GAP_DAYS = 30
REACH_MONTHS = (1, 12, 24)

# 2**14 HyperLogLog registers have a standard error of 0.8 percent.
REACH_SKETCH_BITS = 14


def to_touches(df: DataFrame, date_column: str, touch_kind: str) -> DataFrame:
    """Project rows with a non-null HCP id and date to ``(hcp_id, day, touch_kind)``."""
    return df.filter(all_not_null("hcp_id", date_column)).select(
        "hcp_id",
        F.to_date(date_column).alias("day"),
        F.lit(touch_kind).alias("touch_kind"),
    )


def collect_feed_touches(
    email: DataFrame, calls: DataFrame, kol: DataFrame
) -> DataFrame:
    """Union all contact events as ``(hcp_id, day, touch_kind)``, without deduplicating."""
    return union_by_name(
        [
            to_touches(
                calls.filter(is_actual_call()).filter("actual_calls > 0"),
                "call_date",
                "call",
            ),
            to_touches(email.filter(is_opened()), "event_date", "email"),
            to_touches(kol, "event_date", "kol"),
        ]
    )


def sessionise_touches(
    touches: DataFrame, gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Sessionise each HCP's touch days into episodes, splitting on gaps longer than ``gap_days``.

    The window runs over one row per HCP and day, so partition size is bounded by the date range.
    """
    hcp_window = Window.partitionBy("hcp_id").orderBy("day")
    is_same_episode = F.datediff("day", F.lag("day").over(hcp_window)) <= gap_days
    return (
        touches.groupBy("hcp_id", "day")
        .agg(
            *(
                F.bool_or(F.col("touch_kind") == channel).alias(channel)
                for channel in TOUCH_KINDS
            )
        )
        .withColumn("starts", F.when(is_same_episode, 0).otherwise(1))
        .withColumn("episode_no", F.sum("starts").over(hcp_window).cast("int"))
        .groupBy("hcp_id", "episode_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            *(
                F.count_if(channel).alias(f"{channel}_touches")
                for channel in TOUCH_KINDS
            ),
        )
    )


def estimate_rolling_reach(touches: DataFrame) -> DataFrame:
    """Estimate distinct HCPs per channel (and ``any``) over rolling 1, 12 and 24 month windows.

    The touches are scanned once to build a HyperLogLog sketch per channel and month. Longer windows
    and ``any`` are computed by merging those sketches.
    """
    monthly_sketches = touches.groupBy(
        "touch_kind", F.trunc("day", "month").alias("month")
    ).agg(F.hll_sketch_agg(F.xxhash64("hcp_id"), REACH_SKETCH_BITS).alias("hcps"))
    return (
        monthly_sketches.withColumn(
            "touch_kind", F.explode(F.array("touch_kind", F.lit("any")))
        )
        .withColumn("span", F.explode(F.lit(list(REACH_MONTHS))))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .groupBy(
            "touch_kind", F.add_months("month", "age").alias("month_start"), "span"
        )
        .agg(F.hll_sketch_estimate(F.hll_union_agg("hcps")).alias("reach"))
        .groupBy("touch_kind", "month_start")
        .pivot("span", list(REACH_MONTHS))
        .max("reach")
        .withColumnsRenamed({str(span): f"reach_{span}m" for span in REACH_MONTHS})
        .filter(all_not_null("reach_1m"))
    )


def engagement_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each HCP's cross-channel engagement episodes, with touch days counted per channel."""
    return sessionise_touches(
        collect_feed_touches(*read_tables(spark, data_dir, EMAIL, CALLS, KOL))
    )


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct HCP count per channel over 1, 12 and 24 months."""
    return estimate_rolling_reach(
        collect_feed_touches(*read_tables(spark, data_dir, EMAIL, CALLS, KOL))
    )
