"""Persona reports and lists for dashboards, field teams and campaign measurement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null, total
from hcplens.functions.labels import is_active
from hcplens.functions.measures import round_to_cents, sum_money
from hcplens.operators.ordering import with_running_totals, top_n_per_group
from hcplens.plans.calls.attainment import compute_quarterly_attainment
from hcplens.plans.persona.rules import CALL_SCORE, EMAIL_SCORE
from hcplens.plans.persona.scorecard import score_market
from hcplens.plans.sales.features import COMPETITOR_TOTAL, SALES_TOTAL
from hcplens.sources.tables import read_market

# Aggregation levels of the persona mix, ordered by grouping id.
GRAINS = {
    "state_specialty": ["state", "specialty"],
    "state": ["state"],
    "specialty": ["specialty"],
    "all": [],
}
TARGETS_PER_LIST = 20
CONTROL_PERCENT = 10


def compute_persona_mix(scored: DataFrame) -> DataFrame:
    """Compute persona counts, shares, sales and mean scores by state and specialty, with subtotals.

    ``grain`` distinguishes subtotal rows from groups whose state or specialty is null.
    """
    grouping_sets = [["persona", *dimensions] for dimensions in GRAINS.values()]
    mix = scored.groupingSets(grouping_sets, "persona", "state", "specialty").agg(
        F.get(F.lit(list(GRAINS)), F.grouping_id().cast("int")).alias("grain"),
        F.count("*").alias("hcps"),
        F.count_if(is_active()).alias("active_hcps"),
        sum_money(SALES_TOTAL).alias(SALES_TOTAL),
        F.avg(EMAIL_SCORE).alias("avg_email_score"),
        F.avg(CALL_SCORE).alias("avg_call_score"),
    )
    group_keys = ["grain", "state", "specialty"]
    return mix.select(
        *group_keys,
        "persona",
        "hcps",
        "active_hcps",
        (F.col("hcps") / F.sum("hcps").over(Window.partitionBy(*group_keys))).alias(
            "share_of_group"
        ),
        SALES_TOTAL,
        "avg_email_score",
        "avg_call_score",
    )


def select_top_targets(scored: DataFrame, n: int = TARGETS_PER_LIST) -> DataFrame:
    """Select the top ``n`` Active HCPs by competitor sales for each state and persona."""
    candidates = scored.withColumn(
        COMPETITOR_TOTAL, round_to_cents(COMPETITOR_TOTAL)
    ).filter(is_active() & (F.col(COMPETITOR_TOTAL) > 0))
    group_keys = ["state", "persona"]
    order_by = [F.desc(COMPETITOR_TOTAL), "hcp_id"]
    return top_n_per_group(candidates, group_keys, order_by, n, "target_rank").select(
        *group_keys, "target_rank", "hcp_id", "hcp_name", COMPETITOR_TOTAL, SALES_TOTAL
    )


def sample_control_group(
    scored: DataFrame, seed: int, percent: int = CONTROL_PERCENT
) -> DataFrame:
    """Flag ``percent`` of the Active HCPs in each persona and state, rounded up, as controls.

    HCPs are ranked by a hash of the seed and their id, and the lowest hashes are selected. The
    sample therefore has an exact size and is independent of partitioning and row order.
    """
    stratum_keys = ["persona", "state"]
    sample_hash = F.xxhash64(F.lit(seed), "hcp_id")
    candidates = scored.filter(is_active()).select(
        "hcp_id", *stratum_keys, sample_hash.alias("lot")
    )
    return (
        with_running_totals(
            candidates,
            {"place": F.lit(1)},
            order_by=["lot", "hcp_id"],
            within=stratum_keys,
        )
        .withColumnRenamed("place_overall", "stratum_size")
        .withColumn("control_size", F.ceil(F.col("stratum_size") * percent / 100))
        .withColumn("is_control", F.col("place") <= F.col("control_size"))
        .drop("lot", "place")
    )


def compute_reach_and_frequency(
    scored: DataFrame, quarterly_attainment: DataFrame
) -> DataFrame:
    """Compute call reach and frequency among targeted HCPs by quarter and persona."""
    is_targeted = F.col("planned_calls_quarter") > 0
    is_visited = F.col("actual_calls_quarter") > 0
    targeted_hcps = F.count_if(is_targeted)
    reached_hcps = F.count_if(is_targeted & is_visited)
    total_calls = total("actual_calls_quarter", where=is_targeted & is_visited)
    return (
        quarterly_attainment.filter(all_not_null("call_quarter"))
        .join(scored.select("hcp_id", "persona"), "hcp_id")
        .groupBy("call_quarter", "persona")
        .agg(
            targeted_hcps.alias("targeted_hcps"),
            reached_hcps.alias("reached_hcps"),
            F.count_if(is_targeted & F.col("flag_below_70pct")).alias(
                "below_70pct_hcps"
            ),
            F.count_if(is_visited & ~is_targeted).alias("unplanned_hcps"),
            F.try_divide(reached_hcps * 100.0, targeted_hcps).alias("reach_pct"),
            F.try_divide(total_calls, reached_hcps).alias("call_frequency"),
        )
    )


def persona_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the persona mix cube over state and specialty for dashboards."""
    market = read_market(spark, data_dir)
    return compute_persona_mix(
        score_market(market, keep=["state", "specialty", "status"])
    )


def top_targets_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build call lists of the top 20 Active HCPs by competitor sales per state and persona."""
    market = read_market(spark, data_dir)
    return select_top_targets(
        score_market(market, keep=["hcp_name", "state", "status", COMPETITOR_TOTAL])
    )


def control_group_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Flag a reproducible, stratified 10% sample of Active HCPs as a campaign holdout."""
    market = read_market(spark, data_dir)
    return sample_control_group(score_market(market, keep=["state", "status"]), seed)


def call_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call reach and frequency by current persona to show how field effort is allocated."""
    market = read_market(spark, data_dir)
    return compute_reach_and_frequency(
        score_market(market), compute_quarterly_attainment(market.calls)
    )
