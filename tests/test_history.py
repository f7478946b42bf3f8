"""Test the quarterly history against hand-computed results and up to the maximum date."""

import pytest

from hcplens.catalog import entry_points
from hcplens.functions.dates import get_quarter_ends
from tests.support import assert_same_rows, day, rows_of, write_tables

MAX_DATE = day("9999-12-31")


def market_with_max_date(data_dir, first_sale_date):
    """Write input tables for one synthetic HCP whose only KOL event has a sentinel date."""
    return write_tables(
        data_dir,
        hcp_roster=[("a", *[None] * 7)],
        weekly_sales=[("a", day(first_sale_date), 5.0, None, None)],
        kol_events=[("a", "E", None, MAX_DATE, None, None)],
    )


def test_quarter_ends_range_is_inclusive():
    actual = get_quarter_ends(day("2023-12-31"), day("2024-06-29"))
    assert actual == [day("2023-12-31"), day("2024-03-31")]
    assert get_quarter_ends(MAX_DATE, MAX_DATE) == [MAX_DATE]


@pytest.mark.parametrize(
    "name, rows",
    [
        ("persona_transitions", 4 * 7976 - 1),
        ("persona_score_drift", 4 * 4 * 7976),
        ("persona_change_reasons", 0),
        ("persona_backtest", 0),
    ],
)
def test_reports_handle_thousands_of_snapshots(spark, tmp_path, name, rows):
    data_dir = market_with_max_date(tmp_path, "2024-01-01")
    assert len(rows_of(entry_points()[name](spark, data_dir))) == rows


def test_stored_history_includes_max_date(spark, tmp_path):
    data_dir = market_with_max_date(tmp_path, "9999-07-05")
    history_df = entry_points()["persona_quarterly_history"](spark, data_dir)
    actual = sorted(rows_of(history_df.select("as_of_date", "kol_score")))
    assert actual == [(day("9999-09-30"), 0), (MAX_DATE, 40)]


def test_persona_transitions_and_next_quarter_sales_backtest(spark, tmp_path):
    """One HCP has 179 days of tenure at the first snapshot; another joins on the second."""
    q1_end = day("2024-03-31")
    q2_end = day("2024-06-30")
    join_dates = {"old": day("2015-01-01"), "young": day("2023-10-04"), "new": q2_end}
    sales = [
        ("old", q1_end, 1.0),
        ("old", day("2024-04-01"), 30.0),
        ("young", q2_end, 10.0),
    ]
    data_dir = write_tables(
        tmp_path,
        hcp_roster=[
            (hcp_id, *[None] * 6, join_date) for hcp_id, join_date in join_dates.items()
        ],
        weekly_sales=[(*sale, None, None) for sale in sales],
    )
    expected_transitions = [
        (q2_end, "At Risk", "At Risk", 1, 1.0),
        (q2_end, "Unknown", "At Risk", 1, 1.0),
        (q2_end, None, "Unknown", 1, 1.0),
    ]
    assert_same_rows(
        rows_of(entry_points()["persona_transitions"](spark, data_dir)),
        expected_transitions,
    )
    expected_backtest = [
        (q1_end, "At Risk", 1, 1, 30, 30, 1.5),
        (q1_end, "Unknown", 1, 1, 10, 10, 0.5),
    ]
    assert (
        sorted(rows_of(entry_points()["persona_backtest"](spark, data_dir)))
        == expected_backtest
    )
