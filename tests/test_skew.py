"""Test that hot keys are detected and shuffle skew is mitigated without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from hcplens.catalog import entry_points
from hcplens.models.open_propensity import with_features
from hcplens.operators import joins, neighbours
from hcplens.operators.joins import (
    hot_keys,
    lookup_join,
    prefiltered_anti_join,
    pick,
    split_by_bitmap_filter,
)
from hcplens.plans.sales.skeleton import fill_missing_weeks
from hcplens.plans.timeline.bounds import SalesCalendar
from hcplens.sources.tables import create_small_dataframe
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    get_executed_plan,
    rows_of,
    settings,
    lower_hot_key_thresholds,
)

# Disable Spark's automatic broadcast joins and AQE skew join handling.
NO_SKEW_MITIGATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_splitting_hot_keys_preserves_join_results(spark, monkeypatch, how):
    lower_hot_key_thresholds(monkeypatch)
    keys = (
        ["hot"] * 9
        + [None] * 8
        + ["hot stranger"] * 7
        + ["warm"] * 2
        + ["cold", "stranger"]
    )
    df = create_small_dataframe(spark, list(enumerate(keys)), "n int, k string")
    lookup_df = create_small_dataframe(
        spark, list(enumerate(["hot", None, "warm", "cold"])), "v int, k string"
    )
    skewed_keys = hot_keys(df, ["k"])
    assert len(skewed_keys) == 3
    split_df = lookup_join(df, lookup_df, ["k"], how, skewed_keys)
    expected_df = lookup_join(df, lookup_df, ["k"], how)
    assert_same_rows(rows_of(split_df), rows_of(expected_df))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_hot_keys_preserves_join_results(spark, monkeypatch, how):
    lower_hot_key_thresholds(monkeypatch)
    keys = (
        ["hot"] * 9
        + [None] * 8
        + ["hot stranger"] * 7
        + ["warm"] * 2
        + ["cold", "stranger"]
    )
    df = create_small_dataframe(spark, list(enumerate(keys)) * 2, "n int, k string")
    lookup_df = create_small_dataframe(
        spark, list(enumerate(["hot", None, "warm", "cold"])), "v int, k string"
    )
    salted_df = lookup_join(
        df, lookup_df, ["k"], how, hot_keys(df, ["k"]), shuffle=True
    )
    expected_df = lookup_join(df, lookup_df, ["k"], how)
    assert salted_df.columns == expected_df.columns
    assert_same_rows(rows_of(salted_df), rows_of(expected_df))


def test_shuffle_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(0, 400_000, 1, 1).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 5000) AS k"
    )
    lookup_df = spark.range(5000).selectExpr("id AS k", "-id AS v")
    with settings(spark, NO_SKEW_MITIGATION_CONF):
        joined_df = lookup_join(
            df, lookup_df, ["k"], hot=hot_keys(df, ["k"]), shuffle=True
        )
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 80_000


@pytest.mark.parametrize("words", [1, 2**20])
def test_bitmap_filter_preserves_join_results_at_any_size(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    keys = [None, *range(1, 500)]
    df = create_small_dataframe(spark, [(key,) for key in keys], "k long")
    lookup_df = create_small_dataframe(
        spark, [(key, "found") for key in keys[::25]], "k long, v string"
    )
    assert_same_rows(rows_of(pick(df, lookup_df, ["k"])), rows_of(lookup_df))
    assert_same_rows(
        rows_of(prefiltered_anti_join(df, lookup_df, ["k"])),
        [(k,) for k in keys if k not in keys[::25]],
    )
    assert (split_by_bitmap_filter(df, lookup_df, ["k"])[0].count() == 20) == (
        words > 1
    )


def test_email_history_features_split_input_only_once(spark, monkeypatch):
    lower_hot_key_thresholds(monkeypatch)
    emails_df = spark.range(300).selectExpr(
        "string(id % 7) AS hcp_id",
        "string(id) AS transaction_id",
        "timestampadd(DAY, id % 3, TIMESTAMP_NTZ'2024-01-01') AS sent_at",
        "string(id % 2) AS campaign_id",
        "string(id % 5) AS specialty",
        "id % 4 = 0 AS opened",
        "if(opened, sent_at, NULL) AS opened_at",
        "date(sent_at) AS day",
    )
    with settings(spark, NO_SKEW_MITIGATION_CONF):
        assert get_executed_plan(with_features(emails_df)).count("Range (0, 300") == 2


@pytest.mark.parametrize(
    "name, key", [("campaign_recommendations", "place"), ("lookalike_hcps", "box")]
)
def test_avoids_shuffle_on_low_cardinality_keys(spark, odd_dir, monkeypatch, name, key):
    with settings(spark, NO_SKEW_MITIGATION_CONF):
        result_df = entry_points()[name](spark, odd_dir)
        assert not re.search(
            rf"Exchange hashpartitioning\(.*\b{key}#", get_executed_plan(result_df)
        )
    lower_hot_key_thresholds(monkeypatch)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_BOXES", 0)
    assert_same_rows(rows_of(entry_points()[name](spark, odd_dir)), rows_of(result_df))


def test_hot_key_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            spark.range(1), spark.range(1).selectExpr("int(id)"), ["id"], hot=[0]
        )


def test_uniform_distribution_has_no_hot_keys(spark):
    assert hot_keys(spark.range(1_000_000).selectExpr("id % 1000 AS k"), ["k"]) == []


def test_fill_missing_weeks_distributes_skewed_hcp_across_partitions(spark):
    sales_df = spark.range(0, 600_000, 1, 16).selectExpr(
        "if(id % 3 = 0, '0', string(id % 5000)) AS hcp_id",
        "DATE'2024-01-01' AS week_start",
        "1D AS our_brand_sales",
        "1D AS competitor_brand_sales",
        "'Retail' AS channel",
    )
    active_hcps_df = spark.range(5000).selectExpr(
        "string(id) AS hcp_id", "DATE'2020-01-01' AS join_date"
    )
    with settings(spark, NO_SKEW_MITIGATION_CONF):
        filled_df = fill_missing_weeks(
            active_hcps_df, sales_df, SalesCalendar.of(sales_df)
        )
        partition_sizes = [
            row[1]
            for row in filled_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 60_000


@pytest.mark.parametrize(
    "name",
    [
        "sales_skeleton_filled",
        "sales_restatement_merge",
        "sales_score_by_specialty",
        "email_after_unsubscribe",
        "persona_merged_identities",
    ],
)
def test_results_match_sql_spec_with_hot_keys(spark, odd_dir, monkeypatch, name):
    lower_hot_key_thresholds(monkeypatch)
    assert_matches_spec(entry_points()[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "kol_influence_rank",
        "kol_reach_hops",
        "kol_communities",
        "email_open_propensity",
    ],
)
def test_results_match_baseline_with_hot_keys(spark, odd_dir, monkeypatch, name):
    expected = rows_of(entry_points()[name](spark, odd_dir))
    lower_hot_key_thresholds(monkeypatch)
    assert_same_rows(rows_of(entry_points()[name](spark, odd_dir)), expected)
