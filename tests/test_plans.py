"""Test physical plan properties that matter on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from hcplens import session
from hcplens.catalog import entry_points
from hcplens.workspace import CHECKPOINT_SETTING, new_run_dir, get_checkpoint_dir
from tests.support import assert_same_rows, get_executed_plan, settings

# Disable auto-broadcast to simulate large tables, and print scan metadata in full.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan_of(spark, small_dir):
    with settings(spark, LARGE_TABLE_CONF):
        yield lambda name: get_executed_plan(entry_points()[name](spark, small_dir))


def test_feature_table_scans_and_shuffles_each_feed_once(plan_of):
    plan = plan_of("feature_table")
    assert plan.count("FileScan parquet") == 5
    assert plan.count("Exchange hashpartitioning") == 5
    assert "BroadcastExchange" not in plan


def test_date_filters_are_pushed_down_and_unused_columns_pruned(plan_of):
    plan = plan_of("feature_table")
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\], ReadSchema", plan))
    for column in ("week_start", "call_date", "event_date"):
        assert f"GreaterThanOrEqual({column}," in pushed_filters
    for unused_column in ("channel", "transaction_id", "call_purpose", "venue"):
        assert unused_column not in plan


def test_missing_weeks_are_generated_after_last_shuffle(plan_of):
    for name in ("sales_skeleton", "promotion_carryover"):
        plan = plan_of(name)
        assert plan.rindex("Generate") < plan.index("Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "sales_rolling_windows",
        "sales_lapses",
        "sales_outlier_weeks",
        "engagement_episodes",
        "last_touch_attribution",
        "call_shortfall_streaks",
    ],
)
def test_per_hcp_windows_read_pre_aggregated_rows(plan_of, name):
    window_input_plan = plan_of(name).rsplit("Window [", 1)[1]
    assert "partial_" in window_input_plan.split("FileScan")[0]


def test_sales_lapses_sort_once_and_filter_before_aggregating(plan_of):
    nodes = re.findall(
        r"\b(HashAggregate|Filter|Window|Sort|Exchange)\b", plan_of("sales_lapses")
    )
    last_stage = nodes[: nodes.index("Exchange")]
    assert last_stage == ["HashAggregate", "HashAggregate", "Filter", "Window", "Sort"]


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_targets_by_state"))


@pytest.mark.parametrize(
    "name",
    [
        "sales_skeleton_filled",
        "kol_event_sales_lift",
        "roster_near_duplicates",
        "approx_campaign_overlap",
        "lookalike_hcps",
        "campaign_recommendations",
    ],
)
def test_plans_use_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan_of(name))


@pytest.mark.parametrize(
    "name", ["persona_scorecard", "email_fatigue", "kol_reach_hops"]
)
def test_result_survives_loss_of_cached_blocks_and_shuffle_output(spark, odd_dir, name):
    result_df = entry_points()[name](spark, odd_dir)
    expected = result_df.collect()
    context = spark.sparkContext._jsc
    for cached_rdd in context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), expected)


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    (tmp_path / "feed").write_bytes(bytes(5000))
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", 10)
    with settings(spark, {conf_key: "7"}):
        session.tune_shuffle_partitions(spark, str(tmp_path))
        assert spark.conf.get(conf_key) == "7"
        spark.conf.unset(conf_key)
        session.tune_shuffle_partitions(spark, str(tmp_path))
        assert spark.conf.get(conf_key) == "500"


def test_run_dirs_are_unique_and_under_configured_checkpoint_dir(spark):
    first = new_run_dir(spark, "job")
    second = new_run_dir(spark, "job")
    assert first != second and first.startswith(get_checkpoint_dir(spark))
    assert get_checkpoint_dir(spark).startswith(
        spark.conf.get(CHECKPOINT_SETTING, None) or ""
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
