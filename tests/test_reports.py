"""Test monitoring, planning and compliance reports with hand-calculated cases and synthetic HCPs."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pytest import approx

from hcplens.plans.calls.experiment import call_experiment_readout
from hcplens.plans.calls.planning import allocate_calls
from hcplens.plans.calls.territories import territory_performance, territory_workload
from hcplens.plans.email.consent import email_consent_status, find_mails_after_opt_out
from hcplens.plans.persona.monitoring import explain_persona_changes, compute_score_psi
from hcplens.plans.persona.what_if import (
    persona_cleansing_impact,
    persona_merged_identities,
)
from hcplens.plans.promotion.activity import ACTIVITY_FEEDS
from hcplens.plans.quality.volumes import feed_weekly_volumes, monitor_weekly_volumes
from hcplens.plans.sales.adoption import time_to_first_purchase
from hcplens.sources.schemas import CALLS, EMAIL, KOL, SALES
from hcplens.sources.tables import read_table, create_small_dataframe
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    day,
    create_table_df,
    rows_of,
    write_tables,
)

HISTORY_SCHEMA = (
    "as_of_date date, hcp_id string, sales_score int, email_engagement_score double,"
    " call_attainment_score double, kol_score int, tenure_days int, persona string"
)
MARCH = day("2024-03-31")
JUNE = day("2024-06-30")
MONDAY = day("2024-01-01")


def roster_row(hcp_id, join_date, name=None):
    return (hcp_id, name, "Ulm", "N", "GP", None, "Active", join_date)


def test_persona_change_reasons_include_only_crossed_thresholds(spark):
    history = [
        (MARCH, "slipped", 100, 61.0, 95.0, 60, 400, "High Performer"),
        (JUNE, "slipped", 80, 59.9, 85.0, 60, 491, "Unknown"),
        (MARCH, "came of age", 20, 0.0, 0.0, 0, 89, "Unknown"),
        (JUNE, "came of age", 20, 0.0, 0.0, 0, 180, "At Risk"),
        (MARCH, "stayed", 20, 0.0, 0.0, 0, None, "At Risk"),
        (JUNE, "stayed", 100, 0.0, 0.0, 0, None, "At Risk"),
        (JUNE, "joined", 20, 0.0, 0.0, 0, 1, "Unknown"),
    ]
    reasons_df = explain_persona_changes(
        create_small_dataframe(spark, history, HISTORY_SCHEMA)
    )
    assert sorted(rows_of(reasons_df.select("hcp_id", "risen", "fallen"))) == [
        ("came of age", "tenure_days", ""),
        ("slipped", "", "email_engagement_score"),
    ]


def test_feed_outage_flags_drift_only_for_affected_score(spark):
    history = [
        (as_of, f"h{i}", 60, email_score, -5.0, 40, 400, "Unknown")
        for as_of, email_score in [(MARCH, 250.0), (JUNE, 0.0)]
        for i in range(7)
    ]
    drift_df = compute_score_psi(create_small_dataframe(spark, history, HISTORY_SCHEMA))
    actual = rows_of(
        drift_df.filter("drifted").select("as_of_date", "score", "stability_index")
    )
    assert actual == [(JUNE, "email_engagement_score", approx(2 * 0.7 * math.log(15)))]


def test_merged_identity_uses_tenure_from_earliest_registration(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        hcp_roster=[
            roster_row("a", day("2015-01-01"), "Ann Lee"),
            roster_row("b", MONDAY, "ann-lee"),
        ],
        weekly_sales=[("b", MONDAY, 5.0, None, None)],
    )
    newer_id_df = persona_merged_identities(spark, data_dir).filter("hcp_id = 'b'")
    assert rows_of(newer_id_df) == [("b", "a", 2, 100, "Unknown", 100, "At Risk")]


def test_malformed_activity_is_counted_after_cleansing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        hcp_roster=[roster_row("A", day("2015-01-01"))],
        weekly_sales=[("A", MONDAY, 5.0, None, None)],
        email_activity=[("A", "T", parse_timestamp("2024-01-01"), "OPENED ", None)],
        field_calls=[(" a", MONDAY, "actual", None, 1.0, None, None)],
        kol_events=[
            (hcp_id, "E", None, MONDAY, None, None) for hcp_id in ("a", "A ", "B")
        ],
    )
    actual = rows_of(persona_cleansing_impact(spark, data_dir))
    assert actual == [("A", "At Risk", "High Performer", 0, 100.0, 100.0, 60)]


def test_call_plan_allocates_exact_capacity_proportionally(spark):
    hcps = [(f"n{i}", "N", "Active", 10.0 * i, 0.25) for i in range(1, 200)]
    hcps += [
        ("left", "N", "Terminated", 1e6, 50.5),
        ("returns", None, "Active", -3.0, 4.0),
    ]
    schema = "hcp_id string, state string, status string, market_volume double, recent_calls double"
    plan = allocate_calls(create_small_dataframe(spark, hcps, schema)).collect()
    north_rows = [row for row in plan if row.state == "N"]
    assert (
        sum(row.proposed_calls for row in north_rows)
        == north_rows[0].state_capacity
        == 100
    )
    assert all(
        abs(row.proposed_calls - row.market_volume / 1990) < 1 for row in north_rows
    )
    assert [(row.hcp_id, row.proposed_calls) for row in plan if not row.state] == [
        ("returns", 0)
    ]


def test_emails_after_opt_out_are_counted_only_after_grace_period(spark):
    events = [
        ("a", "T0", parse_timestamp("2024-01-01 12:00:00"), "Unsubscribed"),
        ("a", "T1", parse_timestamp("2024-01-11 12:00:00"), "Sent"),
        ("a", "T1", parse_timestamp("2024-02-01 12:00:00"), "Sent"),
        ("a", "T2", parse_timestamp("2024-01-11 12:00:01"), "Sent"),
        ("a", "T2", parse_timestamp("2024-03-01 12:00:00"), "Unsubscribed"),
        ("b", "T3", None, "Unsubscribed"),
        ("b", "T4", parse_timestamp("2024-03-01 12:00:00"), "Sent"),
    ]
    violations_df = find_mails_after_opt_out(
        create_table_df(spark, EMAIL, [(*event, None) for event in events * 2])
    )
    assert rows_of(violations_df) == [
        ("a", events[0][2], 1, events[3][2], events[3][2])
    ]


def test_missing_and_duplicated_weeks_trigger_volume_alerts(spark):
    rows_per_week = [1, *[100] * 15, 0, 100, 200, 100]
    sales = [
        ("a", MONDAY + timedelta(weeks=week, days=i % 7), None, None, None)
        for week, row_count in enumerate(rows_per_week)
        for i in range(row_count)
    ]
    weeks = sorted(
        monitor_weekly_volumes({SALES: create_table_df(spark, SALES, sales)}).collect()
    )
    assert [week.row_count for week in weeks] == rows_per_week
    assert [week.alert for week in weeks] == [None] * 16 + ["low", None, "high", None]


def collect_alerts(feeds):
    alerts = monitor_weekly_volumes(feeds).filter("alert IS NOT NULL").collect()
    return {
        (row.table_name, row.series, str(row.week_start), row.alert) for row in alerts
    }


def test_complete_feeds_trigger_no_alerts(spark, large_dir):
    assert (
        feed_weekly_volumes(spark, large_dir).filter("alert IS NOT NULL").collect()
        == []
    )


def test_missing_and_duplicated_weeks_are_detected_in_every_feed(spark, large_dir):
    missing_week = "2023-09-25"
    duplicated_week = "2024-04-01"

    def read_with_anomalies(feed):
        df = read_table(spark, large_dir, feed)
        week = F.trunc(feed.date_column, "week")
        return df.filter(week != missing_week).union(df.filter(week == duplicated_week))

    series = [(SALES, "rows"), (EMAIL, "rows"), (KOL, "events")]
    series += [(CALLS, "plans"), (CALLS, "visits")]
    assert collect_alerts(
        {feed: read_with_anomalies(feed) for feed in ACTIVITY_FEEDS}
    ) == {
        (feed.name, name, *alert)
        for feed, name in series
        for alert in [(missing_week, "low"), (duplicated_week, "high")]
    }


@pytest.mark.parametrize(
    "silent, series, due_weeks",
    [
        (SALES, "rows", 11),
        (EMAIL, "rows", 13),
        (CALLS, "visits", 13),
        (KOL, "events", 10),
    ],
)
def test_feed_outage_triggers_low_alerts_up_to_expected_lag(
    spark, large_dir, silent, series, due_weeks
):
    outage_start = day("2025-04-21")
    feeds = {feed: read_table(spark, large_dir, feed) for feed in ACTIVITY_FEEDS}
    feeds[silent] = feeds[silent].filter(F.col(silent.date_column) < outage_start)
    weeks = [
        (series, str(outage_start + timedelta(weeks=week))) for week in range(due_weeks)
    ]
    weeks += [("plans", "2025-06-30")] * (silent is CALLS)
    assert collect_alerts(feeds) == {(silent.name, *week, "low") for week in weeks}


def test_sales_attribution_reflects_territory_reassignment(spark, tmp_path):
    april = day("2024-04-01")
    data_dir = write_tables(
        tmp_path,
        hcp_roster=[roster_row("a", MONDAY), roster_row("b", MONDAY)],
        territory_assignments=[
            (1, "a", 10, MONDAY),
            (3, "a", 20, april),
            (2, "a", 99, april),
            (4, "a", None, april + timedelta(1)),
        ],
        weekly_sales=[
            *[("a", MARCH, 5.0, 1.0, None)] * 2,
            ("a", april, -2.0, None, None),
            (None, april, 7.0, None, None),
        ],
        field_calls=[
            ("a", MONDAY - timedelta(1), "Actual", None, 1.0, None, None),
            ("a", MONDAY, "Planned", 12.0, 3.0, None, None),
        ],
        sales_reps=[*[(1, "Ray", 20, 6)] * 2, (2, "Orr", 20, -1), (3, "Lee", 30, 9)],
    )
    expected_performance = [
        (None, day("2023-10-01"), 0, 0.0, 0.0, 1.0, 0.0),
        (10, MONDAY, 1, 10.0, 2.0, 0.0, 0.0),
        (20, MONDAY, 0, 0.0, 0.0, 0.0, 10.0),
        (20, april, 0, -2.0, 0.0, 0.0, -2.0),
        (None, april, 0, 7.0, 0.0, 0.0, 7.0),
    ]
    assert_same_rows(
        rows_of(territory_performance(spark, data_dir)), expected_performance
    )
    expected_workload = [
        (20, 1, 2, 6, 3.0, 0.5),
        (30, 0, 1, 9, 0.0, 0.0),
        (None, 1, 0, 0, 0.0, None),
    ]
    assert_same_rows(rows_of(territory_workload(spark, data_dir)), expected_workload)


def test_experiment_readout_adjusts_for_baseline_sales(spark, tmp_path):
    """Sales are twice the baseline, plus 10 in the More arm, plus or minus 1."""
    april = day("2024-04-01")
    subjects = {"a": ("More", 0, 11), "b": ("More", 10, 29), "c": ("Fewer", 0, -1)}
    subjects["d"] = ("Fewer", 10, 21)
    enrolments = [
        (hcp_id, april, subject[0]) for hcp_id, subject in subjects.items()
    ] * 2
    enrolments += [
        ("e", april, "more"),
        (None, april, "More"),
        ("a", day("2024-10-01"), "More"),
    ]
    sales = [
        (hcp_id, MONDAY, baseline) for hcp_id, (_, baseline, _) in subjects.items()
    ]
    sales += [(hcp_id, JUNE, outcome) for hcp_id, (*_, outcome) in subjects.items()]
    sales += [("a", MONDAY - timedelta(1), 500), ("a", JUNE + timedelta(1), 500)]
    data_dir = write_tables(
        tmp_path,
        call_experiment=[(i, *enrolment) for i, enrolment in enumerate(enrolments)],
        weekly_sales=[(*sale, None, None) for sale in sales],
        field_calls=[
            ("a", april, call_type, None, 3.0, None, None)
            for call_type in ("Actual", "Planned")
        ],
    )
    actual = rows_of(call_experiment_readout(spark, data_dir))
    assert_same_rows(actual, [(april, 2, 2, 1.5, 10.0, 10.0, math.sqrt(2))])


def test_consent_status_uses_latest_event_and_prefers_opt_out_on_tie(spark, tmp_path):
    noon = parse_timestamp("2024-01-01 12:00:00")
    later = parse_timestamp("2024-01-01 12:00:01")
    data_dir = write_tables(
        tmp_path,
        email_activity=[
            (hcp_id, "T", noon, "Unsubscribed", None) for hcp_id in ("back", "tied")
        ],
        consent_events=[
            (1, "back", later, "Subscribed"),
            (2, "tied", noon, "Subscribed"),
            (3, "tied", later, "subscribed"),
            (4, "undated", None, "Unsubscribed"),
        ],
    )
    assert sorted(rows_of(email_consent_status(spark, data_dir))) == [
        ("back", True, later, "consent_events"),
        ("tied", False, noon, "email_activity"),
    ]


def test_recent_joiner_is_censored_without_lowering_adoption_curve(spark, tmp_path):
    def week(offset):
        return MONDAY + timedelta(weeks=offset)

    join_dates = {
        "quick": week(0),
        "slow": week(0),
        "never": week(0),
        "recent": week(8),
    }
    purchase_dates = {"quick": week(0), "slow": week(4), "stranger": week(10)}
    data_dir = write_tables(
        tmp_path,
        hcp_roster=[roster_row(*hcp) for hcp in join_dates.items()],
        weekly_sales=[
            (*purchase, 1.0, None, None) for purchase in purchase_dates.items()
        ],
    )
    assert sorted(
        rows_of(time_to_first_purchase(spark, data_dir).drop("specialty"))
    ) == [
        (0, 4, 1, 0.25),
        (2, 3, 0, 0.25),
        (4, 2, 1, 0.625),
        (10, 1, 0, 0.625),
    ]
