"""Test against hand-calculated results for three synthetic HCPs and row-level edge cases."""

from datetime import date, timedelta

import pytest
from pytest import approx

from hcplens.functions.dates import get_quarter_ends
from hcplens.plans.calls.attainment import (
    calls_quarter_attainment,
    compute_quarterly_attainment,
)
from hcplens.plans.email.engagement import build_email_features
from hcplens.plans.email.events import email_txn_rollup, summarise_transactions
from hcplens.plans.persona.features import feature_table
from hcplens.plans.persona.rules import STANDARD_RULES, Rule, RuleSet
from hcplens.plans.persona.scorecard import persona_scorecard
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.plans.sales.skeleton import sales_skeleton_filled
from hcplens.plans.timeline.bounds import Lookback, as_of_bounds, compute_date_bounds
from hcplens.sources.schemas import CALLS, EMAIL, KOL, ROSTER, SALES
from hcplens.sources.tables import create_small_dataframe
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    day,
    create_table_df,
    rows_of,
    write_tables,
)

EXAMPLE_TABLES = {
    "hcp_roster": [
        (
            "1001",
            "Ada One",
            "Ulm",
            "N",
            "Cardiology",
            "Permanent",
            "Active",
            day("2019-06-15"),
        ),
        (
            "1002",
            "Bo Two",
            "Åby",
            "S",
            "Oncology",
            "Temporary",
            "Active",
            day("2020-01-10"),
        ),
        (
            "1003",
            "Cy Three",
            "Ulm",
            "N",
            "Urology",
            "Permanent",
            "Terminated",
            day("2018-03-20"),
        ),
    ],
    "weekly_sales": [
        ("1001", day("2023-01-02"), 120.0, 80.0, "Retail"),
        ("1001", day("2023-01-09"), 140.0, 70.0, "Clinic"),
        ("1002", day("2023-01-02"), 90.0, 110.0, "Retail"),
        ("1002", day("2023-01-09"), 100.0, 120.0, "Clinic"),
        ("1003", day("2023-01-02"), 0.0, 50.0, "Retail"),
    ],
    "email_activity": [
        ("1001", "T001", parse_timestamp("2023-02-01 10:00"), "Sent", "C1"),
        ("1001", "T001", parse_timestamp("2023-02-01 10:01"), "Delivered", "C1"),
        ("1001", "T001", parse_timestamp("2023-02-01 10:05"), "Opened", "C1"),
        ("1002", "T002", parse_timestamp("2023-02-15 09:00"), "Sent", "C2"),
        ("1002", "T002", parse_timestamp("2023-02-15 09:02"), "Delivered", "C2"),
    ],
    "field_calls": [
        ("1001", day("2023-01-01"), "Planned", 12.0, None, "Briefing", "2023-Q1"),
        ("1001", day("2023-01-08"), "Actual", None, 1.0, "Briefing", "2023-Q1"),
        ("1002", day("2023-01-01"), "Planned", 8.0, None, "Briefing", "2023-Q1"),
        ("1002", day("2023-01-10"), "Actual", None, 2.0, "Briefing", "2023-Q1"),
    ],
    "kol_events": [
        ("1001", "E1", "Workshop", day("2023-03-15"), "Dosing", "Hall"),
        ("1002", "E2", "Congress", day("2023-02-10"), "Outcomes", "Hall"),
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **EXAMPLE_TABLES)


def test_latest_kol_event_sets_as_of_date(spark, example):
    bounds = as_of_bounds(spark, example).first()
    assert bounds.ref_date == day("2023-03-15")
    assert (bounds.start_24m, bounds.start_12m) == (
        day("2021-03-15"),
        day("2022-03-15"),
    )


def test_scores_and_personas(spark, example):
    assert sorted(rows_of(persona_scorecard(spark, example))) == [
        ("1001", 260.0, 100, 100.0, approx(100 / 12), 40, 1369, 1, 6, "Unknown"),
        ("1002", 190.0, 80, 0.0, 25.0, 40, 1160, 2, 4, "At Risk"),
        ("1003", 0.0, 40, 0.0, 0.0, 0, 1821, 4, 4, "At Risk"),
    ]


def test_features(spark, example):
    columns = ["hcp_id", "sales_volatility_24m", "call_coverage_12m"]
    assert sorted(rows_of(feature_table(spark, example).select(*columns))) == [
        ("1001", approx(14.1421356), approx(1 / 12)),
        ("1002", approx(7.0710678), 0.25),
        ("1003", 0.0, 0.0),
    ]


def test_auxiliary_tables(spark, example):
    emails_df = email_txn_rollup(spark, example).select("statuses", "events_count")
    assert sorted(rows_of(emails_df)) == [
        (["Delivered", "Opened", "Sent"], 3),
        (["Delivered", "Sent"], 2),
    ]
    assert [
        row.in_tenure for row in sales_skeleton_filled(spark, example).collect()
    ] == [True] * 4
    assert sorted(rows_of(calls_quarter_attainment(spark, example))) == [
        ("1001", "2023-Q1", 12.0, 1.0, approx(100 / 12), True),
        ("1002", "2023-Q1", 8.0, 2.0, 25.0, True),
    ]


def test_canonical_roster_deduplicates_registrations(spark):
    roster = [
        ("a", "Late", "Ulm", "N", "GP", "permanent", "aCTIVE", day("2021-01-01")),
        ("a", "Early", None, "S", "ENT", "Locum", "Terminated", day("2020-01-01")),
        ("a", "Undated", "Åby", "S", "GP", None, None, None),
        ("b", None, None, None, None, "permanent ", " active", None),
        (None, "Nobody", None, None, None, None, "Active", None),
    ]
    assert sorted(
        rows_of(build_canonical_roster(create_table_df(spark, ROSTER, roster)))
    ) == [
        ("a", "Early", None, "S", "ENT", "Permanent", "Active", day("2020-01-01")),
        ("b", None, None, None, None, "Temporary", "Terminated", None),
    ]


def test_email_edge_cases(spark):
    def make_events(hcp_id, *statuses):
        return [
            (hcp_id, "T", parse_timestamp("2024-06-01"), status, "C")
            for status in statuses
        ]

    events_df = create_table_df(
        spark,
        EMAIL,
        make_events("only opened", "Opened")
        + make_events("reopened", "Delivered", "Opened", "Opened", "Opened")
        + make_events("bounced", "Bounced")
        + make_events("no status", None),
    )
    scores_df = build_email_features(events_df, Lookback(day("2024-01-01")))
    assert dict(rows_of(scores_df.select("hcp_id", "email_engagement_score"))) == {
        "only opened": 100.0,
        "reopened": 300.0,
        "bounced": 0.0,
        "no status": 0.0,
    }
    assert build_email_features(
        events_df, Lookback(day("2024-05-31"), closed=True)
    ).isEmpty()
    outside_lookback_df = build_email_features(events_df, Lookback(day("2030-01-01")))
    assert rows_of(
        outside_lookback_df.select(
            "email_engagement_score", "last_email_open"
        ).distinct()
    ) == [(None, parse_timestamp("2024-06-01"))]
    summaries = {row.hcp_id: row for row in summarise_transactions(events_df).collect()}
    assert [
        hcp_id for hcp_id, row in summaries.items() if row.opened_but_not_delivered
    ] == ["only opened"]
    assert (summaries["no status"].statuses, summaries["reopened"].events_count) == (
        [],
        2,
    )


def test_attainment_edge_cases(spark):
    calls = [
        ("unplanned", None, "Actual", 5.0, 2.0, None, "Q"),
        ("just enough", None, "Planned", 10.0, None, None, "Q"),
        ("just enough", None, "Actual", None, 7.0, None, "Q"),
        ("unlabelled", None, "Planned", 1.0, None, None, None),
        ("unlabelled", None, "Actual", None, 1.0, None, None),
        ("corrected", None, "Actual", None, -1.0, None, "Q"),
        ("cancelled", None, "Cancelled", 1.0, 1.0, None, "Q"),
    ]
    expected = [
        ("unplanned", "Q", 0.0, 2.0, 100.0, False),
        ("just enough", "Q", 10.0, 7.0, 70.0, False),
        ("unlabelled", None, 1.0, 0.0, 0.0, True),
        ("unlabelled", None, 0.0, 1.0, 100.0, False),
        ("corrected", "Q", 0.0, -1.0, 0.0, True),
    ]
    assert_same_rows(
        rows_of(compute_quarterly_attainment(create_table_df(spark, CALLS, calls))),
        expected,
    )


def test_date_bounds_handle_month_end_and_empty_sales(spark):
    kol_df = create_table_df(
        spark, KOL, [(None, None, None, day("2024-02-29"), None, None)]
    )
    sales_df = create_table_df(
        spark, SALES, [(None, day("2024-01-01"), None, None, None)]
    )
    assert compute_date_bounds(sales_df, kol_df).first().start_24m == day("2022-02-28")
    empty_sales_bounds = compute_date_bounds(sales_df.limit(0), kol_df).first()
    assert abs(empty_sales_bounds.ref_date - date.today()) <= timedelta(1)
    assert empty_sales_bounds.calendar_weeks == 0


def test_quarter_ends_include_both_bounds():
    quarter_ends = [day("2023-09-30"), day("2023-12-31"), day("2024-03-31")]
    assert get_quarter_ends(quarter_ends[0], quarter_ends[-1]) == quarter_ends
    assert get_quarter_ends(day("2023-10-01"), day("2024-03-30")) == quarter_ends[1:2]


SCORE_SCHEMA = (
    "sales_score int, email_engagement_score double, call_attainment_score double, kol_score int,"
    " tenure_days int, expected string"
)


def test_persona_rules_at_boundary_values(spark):
    cases = [
        (100, 100.0, 100.0, 100, 179, "Unknown"),
        (80, 60.0, 80.0, 60, 180, "High Performer"),
        (80, 60.0, 80.0, 60, None, "High Performer"),
        (80, 60.0, 79.5, 60, 180, "Unknown"),
        (60, 40.0, 50.0, 40, 180, "Growth Potential"),
        (60, 79.0, 79.0, 60, 180, "Growth Potential"),
        (60, 79.0, 79.5, 60, 180, "Unknown"),
        (100, 30.0, 40.0, 100, 180, "At Risk"),
        (100, 30.1, 40.0, 100, 180, "Unknown"),
        (20, 0.0, 0.0, 0, 180, "At Risk"),
    ]
    assignments = STANDARD_RULES.apply(
        create_small_dataframe(spark, cases, SCORE_SCHEMA)
    ).collect()
    assert [row.persona for row in assignments] == [row.expected for row in assignments]


def test_applies_custom_rules_from_json(spark):
    rule_set = RuleSet.from_json("""{"low_up_to": {"kol_score": 0},
            "rules": [{"persona": "Doctor's rest", "at_most": {"sales_score": 20}},
                      {"persona": "Absent", "at_least": {"low_flags_sum": 1}},
                      {"persona": "Other"}]}""")
    cases = [
        (20, 0.0, 0.0, 0, 1, "Doctor's rest"),
        (40, 0.0, 0.0, 0, 1, "Absent"),
        (40, 0.0, 0.0, 40, 1, "Other"),
    ]
    assignments = rule_set.apply(
        create_small_dataframe(spark, cases, SCORE_SCHEMA)
    ).collect()
    assert [row.persona for row in assignments] == [row.expected for row in assignments]


def test_rejects_invalid_rules():
    with pytest.raises(ValueError, match="sale_score"):
        Rule("Typo", at_least={"sale_score": 1})
    with pytest.raises(ValueError, match="must be numbers"):
        Rule("Quoted", at_most={"sales_score": "40"})
    with pytest.raises(ValueError, match="last rule"):
        RuleSet(STANDARD_RULES.rules[:-1], STANDARD_RULES.low_up_to)
