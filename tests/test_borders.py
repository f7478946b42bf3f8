"""Boundary tests with hand-computed results and rows on both sides of each rule's threshold.

All HCPs and their records are synthetic. Days are offsets from Monday, 1 January 2024.
"""

import math
from datetime import date, datetime, timedelta

import pytest

from hcplens.catalog import entry_points
from tests.support import assert_same_rows, rows_of, write_tables


def on(days):
    return None if days is None else date(2024, 1, 1) + timedelta(days)


def noon_timestamp(days):
    return None if days is None else datetime(2024, 1, 1, 12) + timedelta(days)


def hcp(hcp_id, joined=-2000, state="N", specialty="GP", status="Active"):
    return (hcp_id, None, None, state, specialty, None, status, on(joined))


def sales_row(hcp_id, days, our_sales, competitor_sales=None, channel=None):
    return (hcp_id, on(days), our_sales, competitor_sales, channel)


def email_event_row(hcp_id, transaction_id, days, status, campaign=None):
    return (hcp_id, transaction_id, noon_timestamp(days), status, campaign)


def planned_call_row(hcp_id, days, calls, quarter=None):
    return (hcp_id, on(days), "Planned", calls, None, None, quarter)


def actual_call_row(hcp_id, days, calls=1, quarter=None):
    return (hcp_id, on(days), "Actual", None, calls, None, quarter)


def talk(hcp_id, event_id, days):
    return (hcp_id, event_id, None, on(days), None, None)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: rows_of(
        entry_points()[name](spark, write_tables(tmp_path, **tables))
    )


def test_rolling_windows_span_28_91_and_364_days(run):
    sales_by_age = {0: 1, 27: 2, 28: 4, 90: 8, 91: 16, 363: 32, 364: 64}
    sales = [
        sales_row("a", -age, our_sales, 3.5) for age, our_sales in sales_by_age.items()
    ]
    actual = run("sales_rolling_windows", weekly_sales=sales)
    assert len(actual) == 7 and max(actual) == (
        "a",
        on(0),
        1.0,
        3.0,
        15.0,
        63.0,
        21.0,
        0.75,
    )


def test_lapse_requires_gap_over_91_days(run):
    sales = [
        sales_row("a", 0, 1),
        sales_row("a", 91, 1, 100),
        sales_row("a", 92, -1, 5),
        sales_row("a", 183, 1, 100),
    ]
    sales += [sales_row("a", 275, 0, 7), sales_row("b", 184, 1)]
    expected = [("a", on(91), on(183), 92, 5.0), ("a", on(183), None, 92, 7.0)]
    assert_same_rows(run("sales_lapses", weekly_sales=sales), expected)


def test_brand_switching_compares_two_182_day_periods(run):
    sales = [
        sales_row("won", -181, 3, 1),
        sales_row("won", -182, 1, 4),
        sales_row("won", -364, 99, 0),
    ]
    sales += [sales_row("lost", 0, 0, 2), sales_row("lost", -363, 2, None)]
    sales += [
        sales_row("tied", 0, 1, 1),
        sales_row("tied", -200, 2, 0),
        sales_row("new", 0, 5, 0),
    ]
    expected = [("won", "won", 0.2, 0.75, 4.0), ("lost", "lost", 1.0, 0.0, 2.0)]
    assert_same_rows(run("brand_switchers", weekly_sales=sales), expected)


def test_outlier_requires_modified_z_score_above_threshold(run):
    amounts = [49, 90, 95, 100, 105, 110, 152]
    sales = [sales_row("a", 7 * week, amount) for week, amount in enumerate(amounts)]
    sales += [
        sales_row("flat", 7 * week, amount) for week, amount in enumerate([5, 5, 900])
    ]
    expected = [("a", on(42), 152.0, 100.0, 10.0, 0.6745 * 5.2)]
    assert_same_rows(run("sales_outlier_weeks", weekly_sales=sales), expected)


def test_dense_features_count_empty_weeks_from_join_date(run):
    sales = [
        sales_row("a", 0, 50),
        sales_row("a", 21, 2),
        sales_row("a", 21, 4),
        sales_row("a", 15, 99),
    ]
    actual = run(
        "sales_features_dense",
        hcp_roster=[hcp("a", 7), hcp("b", 15)],
        weekly_sales=sales,
    )
    assert_same_rows(
        actual, [("a", 3, 1, 2.0, math.sqrt(12), 3.0), ("b", 1, 0, 0.0, None, None)]
    )


def test_gap_fill_covers_70_weeks_and_excludes_misaligned_sale(run):
    sales = [
        sales_row("a", 0, 1),
        sales_row("a", 10, 99),
        sales_row("a", 448, None, 2),
        sales_row("other", 483, 9),
    ]
    actual = run("sales_skeleton_filled", hcp_roster=[hcp("a", 7)], weekly_sales=sales)
    amounts = {0: (1.0, 0.0), 64: (0.0, 2.0)}
    expected = [
        ("a", on(7 * n), on(7), *amounts.get(n, (0.0, 0.0)), None, n > 0)
        for n in range(70)
    ]
    assert_same_rows(actual, expected)


def test_volume_decile_uses_preceding_cumulative_share(run):
    sales = [
        sales_row("a", 0, 30, 20),
        sales_row("c", 0, 20),
        sales_row("b", 0, 20),
        sales_row("d", 0, 9.99),
    ]
    sales += [sales_row("e", 0, 0.01), sales_row("f", 0, -1, 1)]
    actual = run(
        "sales_volume_deciles", hcp_roster=list(map(hcp, "abcdef")), weekly_sales=sales
    )
    expected = [("a", 50.0, 1, 0.5, 10), ("b", 20.0, 2, 0.7, 5), ("c", 20.0, 3, 0.9, 3)]
    assert_same_rows(
        actual, [*expected, ("d", 9.99, 4, 0.9999, 1), ("e", 0.01, 5, 1.0, 1)]
    )


def test_tied_totals_within_specialty_get_same_score(run):
    roster = [*map(hcp, "abcde"), hcp("alone", specialty=None)]
    sales = [
        sales_row("b", 0, 5),
        sales_row("c", 0, 5),
        sales_row("d", 0, 7),
        sales_row("e", 0, 9),
    ]
    scores = [
        (0.0, 40, 0.2),
        (5.0, 80, 0.6),
        (5.0, 80, 0.6),
        (7.0, 100, 0.8),
        (9.0, 100, 1.0),
    ]
    expected = [(hcp_id, "GP", *score) for hcp_id, score in zip("abcde", scores)]
    actual = run("sales_score_by_specialty", hcp_roster=roster, weekly_sales=sales)
    assert_same_rows(actual, [*expected, ("alone", None, 0.0, 100, 1.0)])


def test_market_share_looks_back_exactly_twelve_months(run):
    sales = [
        sales_row("a", -335, 1, 3),
        sales_row("a", 0, 2, 1),
        sales_row("a", 30, 1, 2),
        sales_row("a", 31, -1, 1),
    ]
    sales += [sales_row("stranger", 0, 4)]
    actual = run("market_share_monthly", hcp_roster=[hcp("a")], weekly_sales=sales)
    expected = [
        (on(-365), "N", None, 1, 1.0, 3.0, 0.25, None),
        (on(0), "N", None, 1, 3.0, 3.0, 0.5, 0.25),
        (on(31), "N", None, 0, -1.0, 1.0, None, None),
        (on(0), None, None, 1, 4.0, 0.0, 1.0, None),
    ]
    assert_same_rows(actual, expected)


def test_cohort_retention_includes_quarters_without_buyers(run):
    roster = [
        hcp("first", 10),
        hcp("last", 90),
        hcp("too early", 9),
        hcp("too late", 183),
    ]
    sales = [
        sales_row("last", 10, 4),
        sales_row("first", 182, 3),
        sales_row("last", 182, -1),
    ]
    expected = [
        (on(0), 0, 2, 1, 0.5, 4.0),
        (on(0), 1, 2, 0, 0.0, 0.0),
        (on(0), 2, 2, 1, 0.5, 2.0),
    ]
    assert_same_rows(
        run("join_cohort_retention", hcp_roster=roster, weekly_sales=sales), expected
    )


def test_sales_lift_windows_span_84_days(run):
    sales = [
        sales_row("a", days, 2**n) for n, days in enumerate([-85, -84, -1, 0, 83, 84])
    ]
    kol_events = [
        talk("a", "E", 0),
        talk("a", "E", 1),
        talk("b", "fits", 1),
        talk("b", "too late", 2),
    ]
    actual = run("kol_event_sales_lift", weekly_sales=sales, kol_events=kol_events)
    assert sorted(actual) == [
        ("a", "E", on(0), 6, 24, 18),
        ("b", "fits", on(1), 0, 0, 0),
    ]


def test_last_touch_attribution_window_is_1_to_30_days(run):
    actual = run(
        "last_touch_attribution",
        weekly_sales=[
            sales_row("a", 0, 1),
            sales_row("a", 30, 2),
            sales_row("a", 31, 4),
            sales_row("b", 1, 8),
        ],
        field_calls=[
            actual_call_row("a", 0),
            actual_call_row("b", 0),
            actual_call_row("a", 29, calls=0),
        ],
        email_activity=[
            email_event_row("a", "T", 0, "Opened"),
            email_event_row("b", "T", 0, "Opened"),
        ],
        kol_events=[talk("a", "E", 0)],
    )
    expected_january = [
        ("none", 1, 1.0, None),
        ("kol", 1, 2.0, 30.0),
        ("call", 1, 8.0, 1.0),
    ]
    assert_same_rows(
        actual,
        [*((on(0), *row) for row in expected_january), (on(31), "none", 1, 4.0, None)],
    )


def test_markov_removal_effects_for_three_journeys(run):
    """Cover email-call-converted, email-unconverted (after a same-day purchase) and kol-converted."""
    actual = run(
        "markov_channel_attribution",
        weekly_sales=[sales_row("a", 7, 1), sales_row("b", 7, 1)],
        field_calls=[actual_call_row("a", 0)],
        email_activity=[
            email_event_row("a", "T", 0, "Opened"),
            email_event_row("a", "T", 7, "Opened"),
        ],
        kol_events=[talk("b", "E", 0)],
    )
    touch_counts = {"email": 2, "call": 1, "kol": 1}
    assert_same_rows(
        actual, [(*item, 2 / 3, 1 / 3, 0.5) for item in touch_counts.items()]
    )


def test_adstock_carries_over_80_percent_per_week(run):
    actual = run(
        "promotion_carryover",
        hcp_roster=[hcp("a")],
        weekly_sales=[sales_row(None, 0, 0), sales_row(None, 14, 0)],
        field_calls=[
            actual_call_row("a", -1, 9),
            actual_call_row("a", 6, 5),
            actual_call_row("a", 20, -1),
            actual_call_row("a", 21, 9),
        ],
        email_activity=[email_event_row("a", "T", 7, "Opened")] * 2,
    )
    expected_weeks = [(5.0, 0, 5.0, 0.0), (0.0, 2, 4.0, 2.0), (-1.0, 0, 2.2, 1.6)]
    assert_same_rows(
        actual, [("a", on(7 * n), *week) for n, week in enumerate(expected_weeks)]
    )


def test_gap_over_30_days_starts_new_episode(run):
    actual = run(
        "engagement_episodes",
        field_calls=[actual_call_row("a", 0), actual_call_row("a", 45, calls=0)],
        email_activity=[
            email_event_row("a", "T", 30, "Opened"),
            email_event_row("a", "U", 30, "Opened"),
        ],
        kol_events=[talk("a", None, 61)],
    )
    assert_same_rows(
        actual, [("a", 1, on(0), on(30), 1, 1, 0), ("a", 2, on(61), on(61), 0, 0, 1)]
    )


def test_funnel_assigns_email_to_min_campaign_id(run):
    events = [
        email_event_row("a", "T", 0, "Sent", "b"),
        email_event_row("a", "T", None, "Delivered", "C"),
    ]
    events += [
        email_event_row("a", "T", 1, "Opened"),
        email_event_row("a", "T", 2, "Opened"),
    ]
    events += [
        email_event_row("a", "U", 0, "Delivered", "C"),
        email_event_row("b", "T", 0, "Opened", "C"),
    ]
    events += [
        email_event_row("c", "V", 0, "opened"),
        email_event_row("c", None, 0, "Sent", "C"),
    ]
    expected = [("C", 3, 2, 1, 2, 2, 1, 0.5), (None, 1, 1, 0, 0, 0, 0, None)]
    assert_same_rows(run("campaign_funnel", email_activity=events), expected)


def test_unopened_streaks_are_ordered_by_first_send_time(run):
    send_days = {"T1": 0, "T2": 1, "T3": 1, "T4": 2, "undated": None}
    events = [
        email_event_row("a", transaction_id, days, "Sent")
        for transaction_id, days in send_days.items()
    ]
    events += [
        email_event_row("a", "T1", 9, "Sent"),
        email_event_row("a", "T3", None, "Opened"),
    ]
    assert run("email_fatigue", email_activity=events) == [("a", 4, 1, 2, 1)]


def test_engagement_at_row_event_and_email_grain(run):
    events = [
        email_event_row("a", "T", -730, "Delivered"),
        email_event_row("a", "U", 0, "Delivered"),
    ]
    events += [email_event_row("a", "T", days, "Opened") for days in (-731, 1, 1, 1, 2)]
    sales = [sales_row("a", 0, 1)]
    actual = run(
        "email_engagement_deduplicated", email_activity=events, weekly_sales=sales
    )
    assert actual == [("a", 200.0, 100.0, 50.0)]


def test_shortfall_streak_spans_year_end_and_ends_at_70_percent_attainment(run):
    calls_by_quarter = {
        "2023-Q2": 0,
        "2023-Q4": 6.5,
        "2024-Q1": 0,
        "2024-Q2": 7,
        "2024-Q3": 1,
        "Q4 2024": 0,
    }
    calls = [
        row
        for q, n in calls_by_quarter.items()
        for row in (planned_call_row("a", 0, 10, q), actual_call_row("a", 0, n, q))
    ]
    actual = run("call_shortfall_streaks", field_calls=calls)
    assert actual == [("a", "2023-Q4", "2024-Q1", 2, 20, 6.5)]


def test_reach_counts_only_targeted_hcps(run):
    calls = [
        planned_call_row(hcp_id, 0, 10, "Q") for hcp_id in ("a", "b", "c", "stranger")
    ]
    calls += [
        actual_call_row("a", 0, 7, "Q"),
        actual_call_row("b", 0, 1, "Q"),
        actual_call_row("d", 0, 9, "Q"),
        actual_call_row("a", 0, 5),
    ]
    actual = run(
        "call_reach_frequency", hcp_roster=list(map(hcp, "abcd")), field_calls=calls
    )
    assert_same_rows(actual, [("Q", "At Risk", 3, 2, 2, 1, 200 / 3, 4.0)])


def score_boundary_tables():
    """Build input tables with HCPs at or just below the High Performer thresholds.

    Equal sales give every HCP a sales score of 100, and two events each give a KOL score of 60.
    "star" meets the thresholds exactly and "near" is 5 email points below them. "left" and "new"
    score the same as "near", but "left" is not Active and "new" is one day below minimum tenure.
    """
    opens_by_hcp = {"star": 12, "near": 11, "left": 11, "new": 11}
    roster = [
        hcp("star"),
        hcp("near", -180),
        hcp("new", -179),
        hcp("left", state=None, status=""),
    ]
    return {
        "hcp_roster": roster,
        "weekly_sales": [sales_row(hcp_id, 0, 10) for hcp_id in opens_by_hcp],
        "email_activity": [
            email_event_row(hcp_id, "T", 0, status)
            for hcp_id, open_count in opens_by_hcp.items()
            for status in ["Delivered"] * 20 + ["Opened"] * open_count
        ],
        "field_calls": [
            row
            for hcp_id in opens_by_hcp
            for row in (planned_call_row(hcp_id, 0, 10), actual_call_row(hcp_id, 0, 8))
        ],
        "kol_events": [talk(hcp_id, "E", 0) for hcp_id in opens_by_hcp] * 2,
    }


def test_near_miss_requires_active_status_min_tenure_and_one_score_below_threshold(run):
    actual = run("persona_near_misses", **score_boundary_tables())
    assert actual == [("near", "Unknown", "email_engagement_score", 55.0, 5.0)]


def test_shifted_thresholds_stay_inclusive(run):
    actual = run("persona_threshold_sweep", **score_boundary_tables())
    high_performers = {row[:2]: row[3:] for row in actual if row[2] == "High Performer"}
    expected_by_shift = {-10: (3, 2, 30.0), -5: (3, 2, 30.0), 0: (1, 0, 10.0)}
    assert high_performers == {
        (email_shift, call_shift): expected_by_shift[email_shift]
        for email_shift in expected_by_shift
        for call_shift in expected_by_shift
    }
    assert sum(row[3] for row in actual) == 25 * 4


def test_cube_distinguishes_null_state_from_subtotal(run):
    unknown_persona_rows = [
        row
        for row in run("persona_mix_cube", **score_boundary_tables())
        if row[3] == "Unknown"
    ]
    state_n = (2, 2, 2 / 3, 20.0)
    null_state = (1, 0, 1.0, 10.0)
    all_states = (3, 2, 0.75, 30.0)
    groups = {
        ("state_specialty", "N", "GP"): state_n,
        ("state_specialty", None, "GP"): null_state,
        ("state", "N", None): state_n,
        ("state", None, None): null_state,
        ("specialty", None, "GP"): all_states,
        ("all", None, None): all_states,
    }
    expected = [
        (*group, "Unknown", *metrics, 55.0, 80.0) for group, metrics in groups.items()
    ]
    assert_same_rows(unknown_persona_rows, expected)


def test_top_20_targets_break_ties_by_hcp_id(run):
    ids = [f"h{i:02d}" for i in range(21)]
    roster = [*map(hcp, ids), hcp("left", status="Terminated"), hcp("loyal", state="S")]
    sales = [sales_row(hcp_id, 0, 1, 9 if hcp_id == "h20" else 5) for hcp_id in ids]
    sales += [sales_row("left", 0, 1, 99), sales_row("loyal", 0, 1, 0.004)]
    actual = sorted(run("top_targets_by_state", hcp_roster=roster, weekly_sales=sales))
    assert [row[2:4] for row in actual] == list(enumerate(["h20", *ids[:19]], 1))
    assert actual[0] == ("N", "At Risk", 1, "h20", None, 9.0, 1.0)


def test_delete_and_reinsert_create_two_validity_periods(run):
    changes = [
        (1, 1, None, "N"),
        (2, 2, True, "N"),
        (4, 3, False, "N"),
        (3, 3, False, "S"),
    ]
    updates = [
        (update_id, noon_timestamp(days), is_removed, *hcp("a", state=state))
        for update_id, days, is_removed, state in changes
    ]
    actual = run("roster_history", hcp_roster=[hcp("a")], roster_updates=updates * 2)
    attributes = ("N", "GP", "Active")
    assert_same_rows(
        actual,
        [
            ("a", 1, *attributes, None, noon_timestamp(2)),
            ("a", 2, *attributes, noon_timestamp(3), None),
        ],
    )


def test_roster_conflicts_are_case_sensitive_for_state_but_not_status(run):
    roster = [hcp("a", 0, "N", None, "ACTIVE"), hcp("a", 1, "n")]
    roster += [hcp("A"), hcp("A", status=" active")]
    expected = [
        ("a", "state", 2, "N", "n"),
        ("a", "join_date", 2, "2024-01-01", "2024-01-02"),
        ("A", "status", 2, " active", "active"),
    ]
    assert_same_rows(run("roster_conflicts", hcp_roster=roster), expected)


def test_title_case_preserves_whitespace(run):
    roster = [hcp("a", status=status) for status in ("oN lEAVE", " active", None)]
    actual = run("roster_normalised", hcp_roster=roster)
    assert_same_rows(
        actual, [hcp("a", status=status) for status in ("On Leave", " Active", None)]
    )


def test_orphan_activity_suggests_min_candidate_id(run):
    actual = run(
        "orphan_activity",
        hcp_roster=[hcp("Ab"), hcp("AB"), hcp(None)],
        weekly_sales=[
            sales_row(" ab", 0, 1),
            sales_row(" ab", None, 1),
            sales_row("Ab", 0, 1),
            sales_row(None, 0, 1),
        ],
        kol_events=[talk("zz", "E", 0)],
    )
    sales_orphans = [("weekly_sales", " ab", 2, "AB"), ("weekly_sales", None, 1, None)]
    assert_same_rows(actual, [*sales_orphans, ("kol_events", "zz", 1, None)])


def test_call_audit_lists_validation_errors_in_order(run):
    errors_by_row = {
        (None,) * 7: "missing_id,missing_date,unknown_type,missing_quarter",
        actual_call_row("a", 91, 1.0, "2024-Q1"): "quarter_mismatch",
        ("a", on(0), "Planned", None, -1.0, None, "2024-Q1"): (
            "missing_measure,stray_measure,negative_measure"
        ),
    }
    actual = run(
        "call_record_audit",
        field_calls=[*errors_by_row, actual_call_row("a", 90, 0, "2024-Q1")],
    )
    assert_same_rows(actual, [(*row, errors) for row, errors in errors_by_row.items()])


def test_csv_audit_counts_multiple_errors_per_record(run):
    # Synthetic, deliberately malformed lines.
    header = "﻿HCP_ID,week_start,our_brand_sales,competitor_brand_sales,channel"
    raw_lines = [header, "a,2024-01-01,1,2,Retail", ",2023-02-30", "  ", "a,,,,,"]
    lines = [(n, "sales", "full.csv", n, text) for n, text in enumerate(raw_lines, 1)]
    actual = run(
        "csv_file_audit", csv_lines=[*lines, (9, "sales", "bare.csv", 1, "id")]
    )
    expected = [("full.csv", True, 1, 3, 2, 1, 1), ("bare.csv", False, 0, 0, 0, 0, 0)]
    assert_same_rows(actual, [("sales", *audit) for audit in expected])


def test_column_profile_counts_code_points_and_padded_values(run):
    sales = [
        sales_row(hcp_id, 0, 1) for hcp_id in ("😀😀😀", "a ", "a ", "A", "", None)
    ]
    actual = {
        row[:2]: row[2:] for row in run("input_column_profile", weekly_sales=sales)
    }
    assert len(actual) == 31 and actual["kol_events", "venue"] == (0, 0, 0, 0, None)
    assert actual["weekly_sales", "hcp_id"] == (6, 1, 4, 2, 3)
    assert actual["weekly_sales", "week_start"] == (6, 0, 1, 0, None)
