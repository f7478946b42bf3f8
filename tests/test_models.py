"""Model tests: holdout accuracy, data leakage, persistence and degenerate inputs."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hcplens.functions.measures import log_scale
from hcplens.models.behaviour import behaviour_clusters, lookalike_hcps
from hcplens.models.call_uplift import call_uplift_model
from hcplens.models.early_persona import (
    FEATURES,
    build_early_examples,
    early_persona_model,
    train_early_model,
)
from hcplens.models.forecast import sales_forecast
from hcplens.models.lapse import lapse_risk_model
from hcplens.models.open_propensity import email_open_propensity
from hcplens.models.recommendations import campaign_recommendations, recommend_campaigns
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.sources.tables import read_market
from hcplens.specs import spec_sql
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    day,
    copy_tables_with_overrides,
    rows_of,
    fetch_sql_rows,
    write_tables,
)

SALES_CUTOFF = "((SELECT max(week_start) FROM weekly_sales) - 91)"
EMAIL_CUTOFF = "((SELECT CAST(max(event_date) AS DATE) FROM email_activity) - 180)"


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def roc_auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    return (ranks[labels].mean() - (positives + 1) / 2) / (len(labels) - positives)


def test_lapse_risk_scores_recent_buyers_with_good_auc_and_calibration(spark, data_dir):
    sql = f"""SELECT hcp_id, max(week_start) <= {SALES_CUTOFF} FROM weekly_sales
              WHERE hcp_id IS NOT NULL AND our_brand_sales > 0 GROUP BY 1
              HAVING bool_or({SALES_CUTOFF} - week_start BETWEEN 0 AND 363)"""
    result = rows_of(lapse_risk_model(spark, data_dir))
    assert_same_rows(
        [(row[0], row[2]) for row in result], fetch_sql_rows(data_dir, sql)
    )
    assert all(0 <= row[1] <= 1 for row in result)
    if len(result) >= 500:
        _, risks, lapsed = zip(*result)
        assert roc_auc(risks, lapsed) >= 0.75
        assert abs(np.mean(risks) - np.mean(lapsed)) <= 0.15


def test_forecast_covers_known_hcps_and_beats_naive_baseline(spark, data_dir):
    sql = f"""SELECT hcp_id, round(coalesce(sum(our_brand_sales) FILTER (age < 0), 0), 2),
                     round(coalesce(sum(our_brand_sales) FILTER (age BETWEEN 0 AND 90), 0), 2)
              FROM (SELECT *, {SALES_CUTOFF} - week_start AS age FROM weekly_sales)
              WHERE hcp_id IS NOT NULL GROUP BY 1 HAVING max(age) >= 0"""
    result = rows_of(sales_forecast(spark, data_dir))
    assert_same_rows(
        [(row[0], *row[2:]) for row in result], fetch_sql_rows(data_dir, sql)
    )
    assert all(0 <= row[1] < math.inf for row in result)
    if len(result) >= 500:
        forecast, actual, previous = np.array([row[1:] for row in result]).T
        assert np.abs(forecast - actual).sum() < 0.95 * np.abs(previous - actual).sum()


def test_open_propensity_scores_recent_emails_with_good_auc_and_calibration(
    spark, data_dir
):
    sql = f"""SELECT hcp_id, transaction_id, sent_at, opened FROM ({spec_sql("mail_summaries")})
              WHERE sent_at >= {EMAIL_CUTOFF}"""
    result = rows_of(email_open_propensity(spark, data_dir))
    assert_same_rows(
        [(*row[:3], row[4]) for row in result], fetch_sql_rows(data_dir, sql)
    )
    assert all(0 <= row[3] <= 1 for row in result)
    if len(result) >= 1000:
        *_, probabilities, opened = zip(*result)
        assert roc_auc(probabilities, opened) >= 0.7
        assert abs(np.mean(probabilities) - np.mean(opened)) <= 0.05


@pytest.mark.parametrize("model", [lapse_risk_model, sales_forecast])
def test_sales_models_ignore_data_after_cutoff(spark, medium_dir, tmp_path, model):
    modified_dir = copy_tables_with_overrides(
        medium_dir,
        tmp_path,
        weekly_sales=f"""SELECT * REPLACE (if(week_start > {SALES_CUTOFF}, 0, our_brand_sales)
                         AS our_brand_sales) FROM weekly_sales""",
        email_activity=f"FROM email_activity WHERE event_date < {SALES_CUTOFF} + 1",
        field_calls=f"FROM field_calls WHERE call_date <= {SALES_CUTOFF}",
        kol_events=f"FROM kol_events WHERE event_date <= {SALES_CUTOFF}",
    )
    before, after = (
        rows_of(model(spark, input_dir)) for input_dir in (medium_dir, modified_dir)
    )
    assert_same_rows([row[:2] for row in after], [row[:2] for row in before])


def test_backdated_open_event_does_not_leak_into_predictions(
    spark, small_dir, tmp_path
):
    before = sorted(
        rows_of(email_open_propensity(spark, small_dir)), key=lambda row: row[2]
    )
    hcp_id, txn_id, sent_at, *_ = next(
        row for row in before[len(before) // 2 :] if not row[4]
    )
    early_open = f"'{hcp_id}', '{txn_id}', TIMESTAMP '{sent_at - timedelta(300)}', 'Opened', NULL"
    modified_dir = copy_tables_with_overrides(
        small_dir,
        tmp_path,
        email_activity=f"FROM email_activity UNION ALL SELECT {early_open}",
    )
    after = rows_of(email_open_propensity(spark, modified_dir))
    assert_same_rows(
        *([row[:4] for row in rows if row[2] <= sent_at] for rows in (after, before))
    )


@pytest.mark.parametrize(
    "model",
    [lapse_risk_model, sales_forecast, email_open_propensity, behaviour_clusters],
)
def test_saved_model_reproduces_scores_without_retraining(
    spark, small_dir, tmp_path, model
):
    expected = rows_of(model(spark, small_dir, f"{tmp_path}/first"))
    rescored_df = model(
        spark, small_dir, f"{tmp_path}/second", model_dir=f"{tmp_path}/first/model"
    )
    assert_same_rows(rows_of(rescored_df), expected)
    assert not (tmp_path / "second").exists()


def test_early_features_end_after_ninety_days_and_folds_are_held_out(spark, tmp_path):
    join_date = day("2022-01-03")
    roster = [
        (f"h{n}", None, None, None, None, None, "Active", join_date) for n in range(6)
    ]
    sales = [
        ("h0", join_date + timedelta(days), 10.0, None, None)
        for days in (0, 89, 90, 400)
    ]
    market = read_market(
        spark, write_tables(tmp_path, hcp_roster=roster, weekly_sales=sales)
    )
    examples = build_early_examples(market)
    assert "early_our_sales" in FEATURES
    assert examples.where("hcp_id = 'h0'").first().early_our_sales == pytest.approx(
        math.log(21)
    )
    labelled_by_fold = examples.selectExpr(
        "* EXCEPT (persona)", "string(fold) AS persona"
    )
    assert list(train_early_model(labelled_by_fold, held_out_fold=1)) == ["0", "2"]


def standardised_profiles(data_dir):
    sql = f"""SELECT hcp_id, persona, status, total_our_sales_24m, total_competitor_sales_24m,
                     email_engagement_score, 100 * call_coverage_12m, kol_count_24m
              FROM ({spec_sql("feature_table")}) JOIN ({spec_sql("persona")}) USING (hcp_id)"""
    hcps = sorted(fetch_sql_rows(data_dir, sql))
    log_features = np.log1p(np.array([row[3:] for row in hcps], dtype=float).clip(0))
    stddev = np.where(np.ptp(log_features, axis=0) > 0, log_features.std(0), np.inf)
    return [row[:3] for row in hcps], (log_features - log_features.mean(0)) / stddev


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_clusters_are_compact_and_centroid_distances_are_correct(spark, request, data):
    data_dir = request.getfixturevalue(data)
    hcps, profiles = standardised_profiles(data_dir)
    result = sorted(rows_of(behaviour_clusters(spark, data_dir)))
    assert [row[:2] for row in result] == [row[:2] for row in hcps]
    labels = np.array([row[2] for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array([profiles[labels == cluster].mean(0) for cluster in range(5)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), labels]
    assert [row[3] for row in result] == pytest.approx(
        assigned_distances.tolist(), abs=1e-9
    )
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.45 * (profiles**2).sum()


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, tmp_path):
    roster = [(f"h{n}", *[None] * 7) for n in range(4)]
    sales = [("h0", day("2024-01-01"), 5.0, None, None)]
    data_dir = write_tables(tmp_path, hcp_roster=roster, weekly_sales=sales)
    result_df = behaviour_clusters(spark, data_dir).select(
        "hcp_id", "cluster_no", "distance"
    )
    expected = [("h0", 1, 0.0), ("h1", 0, 0.0), ("h2", 0, 0.0), ("h3", 0, 0.0)]
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.parametrize("data", ["large_dir", "odd_dir"])
def test_lookalikes_are_exact_nearest_neighbours(spark, request, data):
    data_dir = request.getfixturevalue(data)
    hcps, profiles = standardised_profiles(data_dir)
    candidates = [
        n
        for n, row in enumerate(hcps)
        if row[1] != "High Performer" and row[2] == "Active"
    ]
    expected = []
    for (hcp_id, persona, _), profile in zip(hcps, profiles):
        if persona == "High Performer":
            distances = np.linalg.norm(profiles[candidates] - profile, axis=1)
            for rank, n in enumerate(np.argsort(distances, kind="stable")[:5], 1):
                expected.append(
                    (hcp_id, rank, hcps[candidates[n]][0], float(distances[n]))
                )
    assert_same_rows(rows_of(lookalike_hcps(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "model",
    [behaviour_clusters, lookalike_hcps, call_uplift_model, campaign_recommendations],
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "model",
    [
        lapse_risk_model,
        sales_forecast,
        early_persona_model,
        behaviour_clusters,
        lookalike_hcps,
        call_uplift_model,
    ],
)
def test_predictions_stay_finite_with_nan_and_extreme_inputs(
    spark, small_dir, tmp_path, model
):
    def build_corrupt_override(table, column, sql_type):
        invalid_expr = "['nan', 'inf', '-inf', '1e300'][CAST(hash(t) % 500 AS INTEGER)]"
        value = f"coalesce(TRY_CAST({invalid_expr} AS {sql_type}), {column})"
        return {table: f"SELECT * REPLACE ({value} AS {column}) FROM {table} AS t"}

    sales = build_corrupt_override("weekly_sales", "our_brand_sales", "DOUBLE")
    calls = build_corrupt_override("field_calls", "actual_calls", "FLOAT")
    result = rows_of(
        model(spark, copy_tables_with_overrides(small_dir, tmp_path, **sales, **calls))
    )
    predictions = [row[:2] for row in result] if model is sales_forecast else result
    float_values = [
        value for row in predictions for value in row if isinstance(value, float)
    ]
    assert result and all(map(math.isfinite, float_values))


def test_forecast_reports_unclipped_sales_totals(spark, tmp_path):
    amounts = {"huge": 1e60, "endless": math.inf, "usual": 5.0}
    sales = [
        (hcp_id, day(week), amount, None, None)
        for hcp_id, amount in amounts.items()
        for week in ("2024-01-01", "2024-04-01")
    ]
    result = sales_forecast(spark, write_tables(tmp_path, weekly_sales=sales)).collect()
    assert {row.hcp_id: row.actual_sales for row in result} == amounts
    assert {row.hcp_id: row.previous_sales for row in result} == amounts
    assert all(math.isfinite(row.forecast_sales) for row in result)


def test_log_scale_handles_large_values_and_maps_invalid_values_to_zero(spark):
    amounts = [1e60, -1.0, math.inf, math.nan, None]
    scaled = (
        spark.range(1)
        .select(*(log_scale(F.lit(x).cast("double")) for x in amounts))
        .first()
    )
    assert list(scaled) == [pytest.approx(math.log(1e60)), 0, 0, 0, 0]


def responsive_market(num_periods):
    """Generate data confounded by HCP size and time, with call uplift only for email openers."""
    rng = random.Random(6)
    tables = defaultdict(list)
    for index in range(300):
        hcp_id = f"h{index}"
        size = rng.randint(1, 6)
        is_opener = index % 2
        tables["hcp_roster"].append((hcp_id, *[None] * 5, "Active", day("2015-01-01")))
        for period in range(num_periods):
            start = day("2021-01-04") + timedelta(91 * period)
            calls = size + period // 4 + rng.randint(0, 3)
            sales = (
                1000 * size + 80 * period + 50 * is_opener * calls + rng.gauss(0, 30)
            )
            for week in (start, start + timedelta(84)):
                tables["weekly_sales"].append((hcp_id, week, sales / 2, None, None))
            tables["field_calls"].append(
                (hcp_id, start, "Actual", None, float(calls), None, None)
            )
            tables["email_activity"] += [
                (hcp_id, "T", parse_timestamp(str(start)), "Opened", None)
            ] * is_opener
    return tables


def test_call_uplift_recovers_known_effect_under_confounding(spark, tmp_path):
    result = call_uplift_model(
        spark, write_tables(tmp_path, **responsive_market(12))
    ).collect()
    assert len(result) == 300
    for row in result:
        error = abs(row.uplift_per_call - 50 * (int(row.hcp_id[1:]) % 2))
        assert error < 8 and error < 4 * row.standard_error


def test_call_uplift_uses_oldest_period_and_is_stable_as_history_grows(spark, tmp_path):
    full_history_dir = write_tables(tmp_path, **responsive_market(20))

    def estimate_uplifts(name, **overrides):
        result_df = call_uplift_model(
            spark,
            copy_tables_with_overrides(full_history_dir, tmp_path / name, **overrides),
        )
        return np.array([row.uplift_per_call for row in sorted(result_df.collect())])

    early_outlier = "SELECT 'h1', DATE '2021-01-04', 1e7, NULL, NULL"
    with_outlier = estimate_uplifts(
        "a", weekly_sales=f"FROM weekly_sales UNION ALL {early_outlier}"
    )
    with_short_history = estimate_uplifts(
        "b",
        weekly_sales="FROM weekly_sales WHERE week_start >= '2023-01-02'",
        field_calls="FROM field_calls WHERE call_date >= '2023-01-02'",
        email_activity="FROM email_activity WHERE event_date >= '2023-01-02'",
    )
    baseline = estimate_uplifts("c")
    assert 0.01 < np.abs(with_outlier - baseline).max() < 8
    assert np.abs(with_short_history - baseline).max() < 8


def test_call_uplift_is_null_without_calls_and_finite_on_edge_cases(
    spark, odd_dir, tmp_path
):
    result = call_uplift_model(spark, odd_dir).collect()
    assert len(result) == len(fetch_sql_rows(odd_dir, spec_sql("roster_canonical")))
    assert all(
        math.isfinite(row.uplift_per_call + row.standard_error) for row in result
    )
    no_calls_dir = copy_tables_with_overrides(
        odd_dir, tmp_path, field_calls="FROM field_calls LIMIT 0"
    )
    assert {
        row.uplift_per_call for row in call_uplift_model(spark, no_calls_dir).collect()
    } == {None}


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_recommends_up_to_five_unseen_campaigns_per_active_hcp(spark, request, data):
    data_dir = request.getfixturevalue(data)
    received, opened = defaultdict(set), set()
    sql = """SELECT hcp_id, campaign_id, activity_status FROM email_activity
             SEMI JOIN hcp_roster USING (hcp_id) WHERE campaign_id IS NOT NULL"""
    for hcp_id, campaign, status in fetch_sql_rows(data_dir, sql):
        received[hcp_id].add(campaign)
        if status == "Opened":
            opened.add(campaign)
    recs_by_hcp = defaultdict(list)
    for row in sorted(campaign_recommendations(spark, data_dir).collect()):
        recs_by_hcp[row.hcp_id].append(row)
    active_ids = [
        row[0] for row in fetch_sql_rows(data_dir, spec_sql("active_entities"))
    ]
    assert set(recs_by_hcp) <= set(active_ids)
    for hcp_id in active_ids:
        candidates = opened - received[hcp_id]
        recommended = {row.campaign_id for row in recs_by_hcp[hcp_id]}
        assert recommended <= candidates and len(recommended) == min(5, len(candidates))
        assert [row.recommendation_rank for row in recs_by_hcp[hcp_id]] == list(
            range(1, len(recommended) + 1)
        )


def test_top_k_recommendations_are_prefix_of_longer_ranking(spark, odd_dir):
    market = read_market(spark, odd_dir)
    hcps = build_canonical_roster(market.roster)
    expected_df = recommend_campaigns(hcps, market.email, count=10).where(
        "recommendation_rank <= 2"
    )
    assert_same_rows(
        rows_of(recommend_campaigns(hcps, market.email, count=2)), rows_of(expected_df)
    )


def test_recommended_campaigns_have_higher_holdout_open_rate(
    spark, large_dir, tmp_path
):
    holdout_filter = "hash(hcp_id, campaign_id) % 3 = 0"
    train_dir = copy_tables_with_overrides(
        large_dir,
        tmp_path,
        email_activity=f"FROM email_activity WHERE NOT {holdout_filter}",
    )
    sql = f"""SELECT hcp_id, campaign_id, count(*) FILTER (activity_status = 'Opened') > 0
              FROM email_activity WHERE {holdout_filter} AND campaign_id IS NOT NULL GROUP BY 1, 2"""
    outcomes = {row[:2]: row[2] for row in fetch_sql_rows(large_dir, sql)}
    # The holdout set spans all years, so treat campaigns from every year as running.
    all_years_df = campaign_recommendations(spark, train_dir, running_days=10_000)
    recommended = rows_of(all_years_df.select("hcp_id", "campaign_id"))
    recommended_outcomes = [outcomes[pair] for pair in recommended if pair in outcomes]
    assert len(recommended_outcomes) >= 300
    assert np.mean(recommended_outcomes) >= 1.3 * np.mean(list(outcomes.values()))


def test_recommendations_rank_running_campaigns_first_and_predict_opens(
    spark, large_dir, tmp_path
):
    train_dir = copy_tables_with_overrides(
        large_dir,
        tmp_path,
        email_activity="FROM email_activity WHERE event_date < '2025-04-20'",
    )
    recs_by_hcp = defaultdict(list)
    for row in sorted(campaign_recommendations(spark, train_dir).collect()):
        recs_by_hcp[row.hcp_id].append(row)
    opted_out = (
        "SELECT hcp_id FROM email_activity WHERE activity_status = 'Unsubscribed'"
    )
    opted_out = {hcp_id for (hcp_id,) in fetch_sql_rows(train_dir, opted_out)}
    for hcp_id, rows in recs_by_hcp.items():
        running = [row.is_running for row in rows]
        assert running == sorted(running, reverse=True)
        assert running == [
            (row.last_sent or date.min) >= day("2025-04-05") for row in rows
        ]
        assert {row.unsubscribed for row in rows} == {hcp_id in opted_out}

    holdout_sql = """SELECT hcp_id, campaign_id, count(*) FILTER (activity_status = 'Opened') > 0
               FROM email_activity GROUP BY 1, 2 HAVING min(event_date) >= '2025-04-20'"""
    outcomes = {row[:2]: row[2] for row in fetch_sql_rows(large_dir, holdout_sql)}
    recommended = {
        (row.hcp_id, row.campaign_id) for rows in recs_by_hcp.values() for row in rows
    }
    recommended_outcomes = [outcomes[pair] for pair in recommended & outcomes.keys()]
    assert len(recommended_outcomes) >= 300
    assert np.mean(recommended_outcomes) >= 1.1 * np.mean(list(outcomes.values()))
