"""Rule coverage, threshold sensitivity and near-miss analysis on current HCP scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.labels import is_active
from hcplens.functions.measures import sum_money
from hcplens.plans.persona.rules import (
    CALL_SCORE,
    EMAIL_SCORE,
    HIGH_PERFORMER,
    MIN_TENURE_DAYS,
    STANDARD_RULES,
    RuleSet,
)
from hcplens.plans.persona.scorecard import score_market
from hcplens.plans.sales.features import SALES_TOTAL
from hcplens.sources.tables import read_market

THRESHOLD_SHIFTS = (-10, -5, 0, 5, 10)


def compute_rule_coverage(
    scored: DataFrame, rulebook: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Count HCPs matched and assigned per rule. A rule that matches but never assigns is shadowed."""
    rule_stats = (
        F.struct(
            F.lit(rule_no).alias("rule_no"),
            F.lit(rule.persona).alias("persona"),
            F.count_if(rule.is_met()).alias("matching_hcps"),
            F.count_if(F.col("rule_no") == rule_no).alias("assigned_hcps"),
        )
        for rule_no, rule in enumerate(rulebook.rules, 1)
    )
    return (
        scored.agg(F.array(*rule_stats).alias("rules"))
        .select(F.inline("rules"))
        .withColumn("shadowed", F.expr("matching_hcps > 0 AND assigned_hcps = 0"))
    )


def sweep_thresholds(
    scored: DataFrame,
    shifts: Sequence[int] = THRESHOLD_SHIFTS,
    rulebook: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Compute persona sizes for each combination of email and call threshold ``shifts``.

    Scenarios are evaluated and aggregated map-side, so only partial aggregates are shuffled.
    """
    exploded_shifts = F.explode(F.lit(list(shifts)))
    scenarios = (
        scored.withColumnRenamed("persona", "present_persona")
        .withColumn("email_shift", exploded_shifts)
        .withColumn("call_shift", exploded_shifts)
    )
    shifts_by_score = {
        EMAIL_SCORE: F.col("email_shift"),
        CALL_SCORE: F.col("call_shift"),
    }
    return (
        rulebook.apply(scenarios, shifts_by_score)
        .groupBy("email_shift", "call_shift", "persona")
        .agg(
            F.count("*").alias("hcps"),
            F.count_if(F.col("persona") != F.col("present_persona")).alias(
                "moved_in_hcps"
            ),
            sum_money(SALES_TOTAL).alias(SALES_TOTAL),
        )
    )


def find_near_misses(
    scored: DataFrame, rulebook: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Active, established HCPs that miss exactly one threshold of the High Performer rule."""
    gaps = (
        F.struct(
            F.lit(score).alias("missed_score"),
            F.col(score).cast("double").alias("score_value"),
            (float(threshold) - F.col(score)).alias("shortfall"),
        )
        for score, threshold in rulebook.rule_for(HIGH_PERFORMER).at_least.items()
    )
    is_established = F.isnull("tenure_days") | (F.col("tenure_days") >= MIN_TENURE_DAYS)
    return (
        scored.filter(is_active() & is_established)
        .withColumn(
            "missed", F.filter(F.array(*gaps), lambda gap: gap["shortfall"] > 0)
        )
        .filter(F.size("missed") == 1)
        .select("hcp_id", "persona", F.inline("missed"))
    )


def persona_rule_coverage(
    spark: SparkSession, data_dir: str, rulebook: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Report matched and assigned HCP counts per rule to identify shadowed rules."""
    scored = score_market(read_market(spark, data_dir), rulebook=rulebook)
    return compute_rule_coverage(scored, rulebook)


def persona_threshold_sweep(
    spark: SparkSession, data_dir: str, rulebook: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Measure persona sensitivity to the email and call thresholds before changing them."""
    scored = score_market(read_market(spark, data_dir), rulebook=rulebook)
    return sweep_thresholds(scored, rulebook=rulebook)


def persona_near_misses(
    spark: SparkSession, data_dir: str, rulebook: RuleSet = STANDARD_RULES
) -> DataFrame:
    """The HCPs that improving a single score would make High Performers, and the gap to close."""
    scored = score_market(
        read_market(spark, data_dir), keep=["status"], rulebook=rulebook
    )
    return find_near_misses(scored, rulebook)
