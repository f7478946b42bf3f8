"""Entity resolution for people with multiple roster IDs, whose activity is split across personas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null
from hcplens.functions.text import normalize_name
from hcplens.operators.components import connected_components
from hcplens.operators.joins import hot_keys, lookup_join
from hcplens.operators.typos import find_pairs_within_one_edit
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.sources.schemas import ROSTER
from hcplens.sources.tables import read_table


def _with_match_name(df: DataFrame) -> DataFrame:
    return df.withColumn("name", normalize_name("hcp_name")).filter("name != ''")


def near_duplicates(hcps: DataFrame) -> DataFrame:
    """Find canonical HCP pairs with the same city and specialty and names within edit distance 1."""
    candidates = _with_match_name(hcps).filter(all_not_null("city", "specialty"))
    return find_pairs_within_one_edit(
        candidates, "hcp_id", "name", ["city", "specialty"]
    )


def resolve_identities(roster: DataFrame) -> DataFrame:
    """Map each ID to its master ID (the smallest in its identity cluster) and the cluster size.

    Two registrations match if they share a normalized name and either city or join date. Matches
    are transitive. Each ID is linked to the smallest ID with the same match key, which yields the
    same connected components as generating all pairs.
    """
    valid_registrations = roster.filter(all_not_null("hcp_id"))
    match_keys = (
        _with_match_name(valid_registrations)
        .withColumn("join_date", F.col("join_date").cast("string"))
        .unpivot(["hcp_id", "name"], ["city", "join_date"], "attribute", "value")
        .filter(all_not_null("value"))
    )
    key_columns = ["name", "attribute", "value"]
    match_groups = (
        match_keys.groupBy(*key_columns)
        .agg(F.min("hcp_id").alias("anchor"), F.max("hcp_id").alias("last_id"))
        .filter("anchor != last_id")
    )
    edges = lookup_join(
        match_keys, match_groups, key_columns, hot=hot_keys(match_keys, key_columns)
    )
    components = connected_components(edges, "hcp_id", "anchor")

    master_ids = (
        valid_registrations.select("hcp_id")
        .distinct()
        .join(components.withColumnRenamed("node", "hcp_id"), "hcp_id", "left")
        .select("hcp_id", F.coalesce("root", "hcp_id").alias("master_hcp_id"))
    )
    duplicate_counts = components.groupBy(F.col("root").alias("master_hcp_id")).count()
    return lookup_join(
        master_ids,
        duplicate_counts,
        ["master_hcp_id"],
        "left",
        hot_keys(components, ["root"]),
    ).select(
        "hcp_id", "master_hcp_id", (F.zeroifnull("count") + 1).alias("cluster_size")
    )


def roster_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate ID pairs for a data steward to confirm."""
    return near_duplicates(build_canonical_roster(read_table(spark, data_dir, ROSTER)))


def roster_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a master ID to every roster ID so that each person's activity can be consolidated."""
    return resolve_identities(read_table(spark, data_dir, ROSTER))
