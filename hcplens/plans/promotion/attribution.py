"""Last-touch and Markov chain attribution of sales to channels.

Both methods union touches and sales into one daily timeline per HCP. This avoids a range join and
bounds the size of each window partition by the number of calendar days.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null
from hcplens.functions.measures import sum_money
from hcplens.operators.joins import union_by_name
from hcplens.plans.promotion.touches import (
    TOUCH_KINDS,
    to_touches,
    collect_feed_touches,
)
from hcplens.plans.sales.features import is_purchase
from hcplens.sources.schemas import CALLS, EMAIL, KOL, SALES
from hcplens.sources.tables import read_tables, create_small_dataframe

ATTRIBUTION_WINDOW_DAYS = 30

# Sort order for same-day events. Also the tie-breaker for last-touch attribution.
INTRADAY_ORDER = ["purchase", "email", "call", "kol"]


def _intraday_rank() -> Column:
    return F.array_position(F.lit(INTRADAY_ORDER), F.col("touch_kind")).cast("int")


def attribute_last_touch(sales: DataFrame, touches: DataFrame) -> DataFrame:
    """Aggregate monthly sales by the channel of the last touch in the 30 days before each sale."""
    dated_sales = sales.filter(all_not_null("week_start")).withColumnRenamed(
        "week_start", "day"
    )
    daily_activity = (
        union_by_name([dated_sales, touches])
        .groupBy("hcp_id", "day")
        .agg(
            F.count_if(F.isnull("touch_kind")).alias("sales_rows"),
            F.sum("our_brand_sales").alias("ours"),
            F.max(_intraday_rank()).alias("touch"),
        )
    )
    preceding_window = (
        Window.partitionBy("hcp_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_touch_day = F.max(F.when(all_not_null("touch"), F.col("day"))).over(
        preceding_window
    )
    sale_days = daily_activity.withColumns(
        {
            "last_touch": F.last("touch", ignorenulls=True).over(preceding_window),
            "lag": F.datediff("day", last_touch_day),
        }
    ).filter("sales_rows > 0")

    is_attributed = F.col("lag") <= ATTRIBUTION_WINDOW_DAYS
    channel = F.when(
        is_attributed, F.try_element_at(F.lit(INTRADAY_ORDER), "last_touch")
    ).otherwise("none")
    total_lag = F.sum(F.when(is_attributed, F.col("lag") * F.col("sales_rows")))
    month = F.trunc("day", "month")
    return sale_days.groupBy(
        month.alias("month_start"), channel.alias("touch_kind")
    ).agg(
        F.sum("sales_rows").alias("sales_rows"),
        sum_money("ours").alias("our_sales"),
        (total_lag / F.sum("sales_rows")).alias("avg_lag_days"),
    )


def count_journey_transitions(sales: DataFrame, touches: DataFrame) -> DataFrame:
    """Count state transitions from ``source`` to ``target``, returning at most 18 rows.

    A journey is a sequence of consecutive touches. It begins in ``start`` and ends in ``won`` if
    followed by a purchase, otherwise in ``lost``.
    """
    purchases = to_touches(sales.filter(is_purchase()), "week_start", "purchase")
    hcp_window = Window.partitionBy("hcp_id").orderBy("day", "place")
    steps = (
        touches.unionByName(purchases)
        .distinct()
        .withColumn("place", _intraday_rank())
        .select(
            "touch_kind",
            F.lag("touch_kind", default="purchase").over(hcp_window).alias("previous"),
            F.lead("touch_kind", default="lost").over(hcp_window).alias("next"),
        )
        .filter("touch_kind != 'purchase'")
        .replace("purchase", "won", "next")
    )

    def build_transition(source: Column, target: Column) -> Column:
        return F.struct(source.alias("source"), target.alias("target"))

    start_transition = F.when(
        F.col("previous") == "purchase",
        build_transition(F.lit("start"), F.col("touch_kind")),
    )
    next_transition = build_transition(F.col("touch_kind"), F.col("next"))
    return (
        steps.select(F.inline(F.array(start_transition, next_transition)))
        .filter(all_not_null("source"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("moves"))
    )


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute the relative drop in win probability when each channel is removed.

    Journeys that reach the removed channel count as lost.
    """
    counts = Counter(
        {(source, target): count for source, target, count in transitions.collect()}
    )
    baseline_prob = _win_probability(counts, TOUCH_KINDS)
    effects = []
    for channel in TOUCH_KINDS:
        prob_without = _win_probability(
            counts, [other for other in TOUCH_KINDS if other != channel]
        )
        effect = 1 - prob_without / baseline_prob if baseline_prob else None
        effects.append(
            (
                channel,
                _count_outgoing_transitions(counts, channel),
                baseline_prob,
                prob_without,
                effect,
            )
        )
    return create_small_dataframe(
        transitions.sparkSession,
        effects,
        "touch_kind string, touches bigint, win_probability double,"
        " win_probability_without double, removal_effect double",
    )


def _count_outgoing_transitions(counts: Counter, state: str) -> int:
    return sum(count for (source, _), count in counts.items() if source == state)


def _win_probability(counts: Counter, channels: Sequence[str]) -> float:
    """Return the probability of reaching ``won`` from ``start`` using only ``channels``."""

    def get_transition_probs(source: str, targets: Sequence[str]) -> list[float]:
        return [
            counts[source, target] / max(_count_outgoing_transitions(counts, source), 1)
            for target in targets
        ]

    transition_matrix = np.array(
        [get_transition_probs(channel, channels) for channel in channels]
    )
    direct_win_probs = np.array(
        [get_transition_probs(channel, ["won"]) for channel in channels]
    )
    absorption_probs = np.linalg.solve(
        np.eye(len(channels)) - transition_matrix, direct_win_probs
    )
    return np.dot(get_transition_probs("start", channels), absorption_probs).item()


def _read_sales_and_touches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sales, *contact_feeds = read_tables(spark, data_dir, SALES, EMAIL, CALLS, KOL)
    return sales, collect_feed_touches(*contact_feeds)


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by last-touch channel, with unattributed sales under ``none``."""
    return attribute_last_touch(*_read_sales_and_touches(spark, data_dir))


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's removal effect, which also credits touches early in a journey."""
    return compute_removal_effects(
        count_journey_transitions(*_read_sales_and_touches(spark, data_dir))
    )
