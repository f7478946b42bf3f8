"""Test invariants that must hold for any market, regardless of its data or storage layout."""

from dataclasses import replace

from pyspark.sql import functions as F
from hcplens.plans.email.events import summarise_transactions
from hcplens.plans.persona.rule_analysis import compute_rule_coverage
from hcplens.plans.persona.rules import STANDARD_RULES
from hcplens.plans.sales.features import sales_features_24m
from hcplens.plans.sales.skeleton import (
    sales_skeleton_filled,
    sales_skeleton_reconciliation,
)
from hcplens.sources.tables import read_market
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    day,
    get_executed_plan,
    rows_of,
)


def test_only_rule_five_is_shadowed_across_score_grid(spark):
    percentages = [step / 2 for step in range(-2, 204)]
    values_by_column = {
        "sales_score": [20, 40, 60, 80, 100],
        "email_engagement_score": percentages,
        "call_attainment_score": percentages,
        "kol_score": [0, 40, 60, 80, 100],
        "tenure_days": [None, 179, 180],
    }
    grid = spark.range(1)
    for column, values in values_by_column.items():
        grid = grid.withColumn(column, F.explode(F.lit(values)))
    coverage = compute_rule_coverage(STANDARD_RULES.apply(grid)).collect()
    assert [rule.rule_no for rule in coverage if rule.shadowed] == [5]
    assert sum(rule.assigned_hcps for rule in coverage) == 75 * len(percentages) ** 2


def test_duplicate_events_do_not_change_transaction_rollup(spark, odd_dir):
    email_df = read_market(spark, odd_dir).email
    rollups = (
        summarise_transactions(df).drop("received_rows")
        for df in (email_df, email_df.union(email_df))
    )
    assert_same_rows(*map(rows_of, rollups))


def test_reconciliation_totals_match_sales_series(spark, odd_dir):
    tenure_status = F.when(F.col("in_tenure"), "in_tenure").otherwise("outside_tenure")
    totals_df = (
        sales_skeleton_filled(spark, odd_dir)
        .groupBy(tenure_status)
        .sum("our_brand_sales")
    )
    reconciled_df = sales_skeleton_reconciliation(spark, odd_dir).filter(
        "fate LIKE '%tenure'"
    )
    assert_same_rows(
        rows_of(totals_df), rows_of(reconciled_df.groupBy("fate").sum("our_sales"))
    )


def test_sales_partitioned_by_week_match_spec_and_prune_partitions(
    spark, odd_dir, tmp_path
):
    market = read_market(spark, odd_dir)
    market.sales.write.partitionBy("week_start").parquet(
        f"{tmp_path}/weekly_sales.parquet"
    )
    market.kol.write.parquet(f"{tmp_path}/kol_events.parquet")
    features = sales_features_24m(spark, str(tmp_path))
    assert_matches_spec(features, "sales_features_24m", odd_dir)
    assert ">= 2022-02-28" in get_executed_plan(features).split("PartitionFilters:")[1]
