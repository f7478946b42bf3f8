"""HCP sales rankings: quantiles, scores and volume deciles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.measures import round_to_cents, to_decimal_amount, integer_divide
from hcplens.functions.scores import SALES_BUCKETS, SALES_SCORE_STEP, score_by_cuts
from hcplens.operators.joins import left_join_all, hot_keys, lookup_join
from hcplens.operators.ordering import with_running_totals
from hcplens.operators.quantiles import exact_quantiles
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.plans.sales.features import (
    COMPETITOR_TOTAL,
    SALES_TOTAL,
    build_sales_features,
)
from hcplens.plans.timeline.bounds import Lookback
from hcplens.sources.schemas import KOL, ROSTER, SALES
from hcplens.sources.tables import read_tables
from hcplens.workspace import materialise

# The relative rank error of an approximate quantile is 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def join_sales_totals(
    hcps: DataFrame, sales: DataFrame, lookback: Lookback
) -> DataFrame:
    """Add 24-month sales and ``market_volume`` to ``hcps``, rounded to cents; 0 if no sales."""
    totals = left_join_all(
        hcps, "hcp_id", build_sales_features(sales, lookback)
    ).fillna(0.0)
    return totals.select(
        *hcps.columns,
        round_to_cents(SALES_TOTAL).alias(SALES_TOTAL),
        round_to_cents(F.col(SALES_TOTAL) + F.col(COMPETITOR_TOTAL)).alias(
            "market_volume"
        ),
    )


def estimate_sales_quantiles(totals: DataFrame) -> DataFrame:
    """Estimate the sales bucket cut points with a single-pass sketch; all 0 for empty input."""
    percentiles = [100 * bucket // SALES_BUCKETS for bucket in range(1, SALES_BUCKETS)]
    cut_points = F.percentile_approx(
        SALES_TOTAL, [p / 100 for p in percentiles], SKETCH_ACCURACY
    )
    return (
        totals.agg(cut_points.alias("cuts"))
        .select("cuts", F.posexplode(F.lit(percentiles)).alias("place", "percentile"))
        .select("percentile", F.zeroifnull(F.get("cuts", "place")).alias("cut_point"))
    )


def compute_peer_scores(totals: DataFrame) -> DataFrame:
    """Compute each HCP's sales score and percentile within their specialty.

    A total reaches the k-th quintile cut point exactly when at least k/5 of the peers are at or
    below it, so a single cumulative count gives both results.
    """
    group_keys = ["specialty", SALES_TOTAL]
    totals = materialise(totals.select("hcp_id", *group_keys))
    peer_counts = with_running_totals(
        totals.groupBy(*group_keys).count(),
        {"peers": F.col("count")},
        order_by=[SALES_TOTAL],
        within=["specialty"],
    )
    running_count = F.col("peers")
    total_count = F.col("peers_overall")
    bucket = F.least(
        integer_divide(running_count * SALES_BUCKETS, total_count) + 1,
        F.lit(SALES_BUCKETS),
    )
    return lookup_join(
        totals, peer_counts, group_keys, hot=hot_keys(totals, group_keys)
    ).select(
        *totals.columns,
        (bucket * SALES_SCORE_STEP).cast("int").alias("peer_sales_score"),
        (running_count / total_count).alias("peer_percentile"),
    )


def assign_volume_deciles(totals: DataFrame) -> DataFrame:
    """Rank HCPs with positive market volume in descending order and assign equal-volume deciles."""
    volume = to_decimal_amount("market_volume")
    ranked = with_running_totals(
        totals.select("hcp_id", "market_volume").filter("market_volume > 0"),
        {"volume_rank": F.lit(1), "held": volume},
        order_by=[F.desc("market_volume"), "hcp_id"],
    )
    running_volume = F.col("held")
    total_volume = F.col("held_overall")
    decile_offset = integer_divide((running_volume - volume) * 10, total_volume)
    return ranked.select(
        "hcp_id",
        "market_volume",
        "volume_rank",
        (running_volume.cast("double") / total_volume.cast("double")).alias(
            "cumulative_share"
        ),
        (10 - decile_offset).cast("int").alias("decile"),
    )


def _read_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    roster, sales, kol = read_tables(spark, data_dir, ROSTER, SALES, KOL)
    return join_sales_totals(
        build_canonical_roster(roster), sales, Lookback.of(sales, kol)
    )


def sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the four cut points between the sales score buckets."""
    return estimate_sales_quantiles(_read_totals(spark, data_dir))


def sales_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each HCP's sales score without reading email or call data."""
    totals = materialise(_read_totals(spark, data_dir).select("hcp_id", SALES_TOTAL))
    cut_points = exact_quantiles(totals, SALES_TOTAL, SALES_BUCKETS)
    return totals.withColumn("sales_score", score_by_cuts(SALES_TOTAL, cut_points))


def sales_score_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sales within each specialty to avoid penalizing low-volume specialties."""
    return compute_peer_scores(_read_totals(spark, data_dir))


def sales_volume_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market volume deciles for field targeting; decile 10 contains the top prescribers."""
    return assign_volume_deciles(_read_totals(spark, data_dir))
