"""Approximate queries over the full email log using fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null
from hcplens.sources.schemas import EMAIL
from hcplens.sources.tables import read_table
from hcplens.workspace import materialise

KEY_COLUMNS = ("hcp_id", "transaction_id", "campaign_id")
HEAVY_HITTER_SHARE = 0.01

# 2**13 hashes per audience keep the standard error of the Jaccard index below 0.006.
AUDIENCE_SKETCH_BITS = 13
CAMPAIGNS_PER_TILE = 32


def find_heavy_hitters(
    email: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return values making up at least ``min_share`` of a key column, with their row counts.

    The first pass keeps ``2 / min_share`` Misra-Gries counters per column, which guarantees no
    false negatives. The second pass counts only those candidates, so rare values are never shuffled.
    """
    candidates = email.stat.freqItems(list(KEY_COLUMNS), min_share / 2).first()
    key_structs = [
        F.struct(
            F.lit(column).alias("key_column"),
            F.col(column).alias("value"),
            F.col(column)
            .isin([value for value in items if value is not None])
            .alias("candidate"),
        )
        for column, items in zip(KEY_COLUMNS, candidates)
    ]
    non_null_count = F.sum("estimated_rows").over(Window.partitionBy("key_column"))
    return (
        email.select(F.inline(F.array(*key_structs)))
        .filter(all_not_null("value"))
        .groupBy(
            "key_column", F.when(F.col("candidate"), F.col("value")).alias("key_value")
        )
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("share", F.col("estimated_rows") / non_null_count)
        .filter(all_not_null("key_value") & (F.col("share") >= min_share))
        .drop("share")
    )


def estimate_audience_overlap(
    email: DataFrame, sketch_bits: int = AUDIENCE_SKETCH_BITS
) -> DataFrame:
    """Estimate the Jaccard index of the audiences of each pair of campaigns.

    The log is scanned once to build a theta sketch per campaign; the remaining cost depends only on
    the number of campaigns. The tiled self-join shuffles each sketch once per tile, not per pair.
    """
    # Hash the id first so that empty strings are counted; the sketch would otherwise skip them.
    sketches = materialise(
        email.filter(all_not_null("hcp_id", "campaign_id"))
        .groupBy("campaign_id")
        .agg(F.theta_sketch_agg(F.xxhash64("hcp_id"), sketch_bits).alias("audience"))
    )
    num_tiles = max(1, math.ceil(sketches.count() / CAMPAIGNS_PER_TILE))
    num_partitions = min(
        num_tiles * num_tiles, email.sparkSession.sparkContext.defaultParallelism
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches.select(
            F.col("campaign_id").alias(f"campaign_{suffix}"),
            F.col("audience").alias(f"audience_{suffix}"),
            F.pmod(F.hash("campaign_id"), F.lit(num_tiles)).alias(f"tile_{suffix}"),
            F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))).alias(
                f"tile_{other_suffix}"
            ),
        ).repartition(num_partitions, "tile_a", "tile_b")

    # Intersect with the union sketch so that both estimates use the same sample of hashes.
    intersection = F.theta_intersection(
        F.theta_intersection("audience_a", "audience_b"), "either"
    )
    jaccard = F.theta_sketch_estimate(intersection) / F.theta_sketch_estimate("either")
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["tile_a", "tile_b"])
        .filter("campaign_a < campaign_b")
        .withColumn("either", F.theta_union("audience_a", "audience_b", sketch_bits))
        .select("campaign_a", "campaign_b", jaccard.alias("jaccard"))
    )


def approx_heavy_email_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipients, emails and campaigns with at least 1% of the log, such as mail scanners."""
    return find_heavy_hitters(read_table(spark, data_dir, EMAIL))


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise audience overlap to identify campaigns that email the same HCPs."""
    return estimate_audience_overlap(read_table(spark, data_dir, EMAIL))
