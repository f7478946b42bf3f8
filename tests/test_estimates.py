"""Check outputs with no exact SQL spec against brute-force results and their error bounds."""

import bisect
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from hcplens.plans.email.mails import approx_open_latency
from hcplens.plans.email.sketches import (
    KEY_COLUMNS,
    approx_campaign_overlap,
    approx_heavy_email_keys,
    estimate_audience_overlap,
    find_heavy_hitters,
)
from hcplens.plans.persona.reports import control_group_sample, sample_control_group
from hcplens.plans.promotion.response import fit_response, promotion_response_fit
from hcplens.plans.promotion.touches import approx_rolling_reach
from hcplens.plans.sales.ranking import sales_quantiles
from hcplens.sources.tables import create_small_dataframe
from hcplens.specs import spec_sql
from tests.support import assert_same_rows, rows_of, fetch_sql_rows


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_within_one_percent(value, percentile, values):
    sorted_values = sorted(values)
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    assert min_rank <= max_rank, f"{value} is not one of the values"
    assert min_rank <= math.ceil((percentile + 1) * len(sorted_values) / 100)
    assert max_rank >= (percentile - 1) * len(sorted_values) // 100


def test_sales_quantiles_are_within_rank_error(spark, data_dir):
    totals = [row[1] for row in fetch_sql_rows(data_dir, spec_sql("sales_score"))]
    quantiles = dict(rows_of(sales_quantiles(spark, data_dir)))
    assert list(quantiles) == [20, 40, 60, 80]
    for percentile, estimate in quantiles.items():
        assert_rank_within_one_percent(estimate, percentile, totals or [0.0])


def test_open_latency_percentiles_are_within_rank_error(spark, data_dir):
    latencies = dict(
        fetch_sql_rows(
            data_dir,
            f"""SELECT campaign_id, list((epoch_us(opened_at) - epoch_us(sent_at)) / 1e6)
                FROM ({spec_sql("mail_summaries")}) WHERE opened_at >= sent_at GROUP BY 1""",
        )
    )
    actual = rows_of(approx_open_latency(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        campaign: len(values) for campaign, values in latencies.items()
    }
    for campaign, _, *estimates in actual:
        for percentile, estimate in zip((50, 90, 99), estimates, strict=True):
            assert_rank_within_one_percent(estimate, percentile, latencies[campaign])


def test_rolling_reach_is_within_five_percent(spark, data_dir):
    reached_hcps = defaultdict(set)
    for hcp_id, day, channel in fetch_sql_rows(data_dir, spec_sql("touches")):
        for channel_key in (channel, "any"):
            reached_hcps[channel_key, day.year * 12 + day.month].add(hcp_id)
    actual = {
        (channel, month.year * 12 + month.month): reach
        for channel, month, *reach in rows_of(approx_rolling_reach(spark, data_dir))
    }
    assert actual.keys() == reached_hcps.keys()
    for (channel, month), estimates in actual.items():
        for window_months, estimate in zip((1, 12, 24), estimates, strict=True):
            exact = len(
                set().union(
                    *(
                        reached_hcps.get((channel, month - lag), ())
                        for lag in range(window_months)
                    )
                )
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_heavy_hitters_are_keys_with_at_least_one_percent_frequency(spark, data_dir):
    expected = []
    for column in KEY_COLUMNS:
        values = fetch_sql_rows(
            data_dir, f"SELECT {column} FROM email_activity WHERE {column} NOT NULL"
        )
        counts = Counter(value for value, in values)
        expected += [
            (column, *item) for item in counts.items() if item[1] * 100 >= len(values)
        ]
    assert_same_rows(rows_of(approx_heavy_email_keys(spark, data_dir)), expected)


def test_finds_heavy_hitters_in_mostly_null_column(spark):
    email_df = spark.range(0, 200_000, 1, 7).selectExpr(
        "CASE WHEN id % 2000 = 0 THEN 'heavy' WHEN id % 20 = 0 THEN string(id) END AS hcp_id",
        "string(id) AS transaction_id",
        "string(NULL) AS campaign_id",
    )
    assert rows_of(find_heavy_hitters(email_df)) == [("hcp_id", "heavy", 100)]


def assert_overlaps_close(actual, audiences):
    exact = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in combinations(sorted(audiences), 2)
    }
    assert sorted(row[:2] for row in actual) == sorted(exact)
    errors = [abs(jaccard - exact[a, b]) for a, b, jaccard in actual]
    assert all(0 <= row[2] <= 1 for row in actual) and max(errors, default=0) <= 0.05
    assert sum(error > 0.02 for error in errors) <= 0.05 * len(errors)


def test_campaign_overlaps_are_within_tolerance(spark, data_dir):
    sql = """SELECT campaign_id, list(hcp_id) FROM email_activity
             WHERE campaign_id IS NOT NULL AND hcp_id IS NOT NULL GROUP BY 1"""
    audiences = {campaign: set(ids) for campaign, ids in fetch_sql_rows(data_dir, sql)}
    assert_overlaps_close(rows_of(approx_campaign_overlap(spark, data_dir)), audiences)


def test_overlaps_are_within_tolerance_when_audiences_exceed_sketch_size(spark):
    id_ranges = {
        "a": (0, 90_000),
        "twin": (0, 90_000),
        "b": (30_000, 120_000),
        "tiny": (5, 9),
    }
    email_df = create_small_dataframe(
        spark,
        [(name, *bounds) for name, bounds in id_ranges.items()],
        "campaign_id string, lo int, hi int",
    ).selectExpr("campaign_id", "explode(sequence(lo, hi - 1)) AS number")
    actual = rows_of(
        estimate_audience_overlap(
            email_df.selectExpr("campaign_id", "string(number) AS hcp_id")
        )
    )
    assert_overlaps_close(
        actual, {name: set(range(*bounds)) for name, bounds in id_ranges.items()}
    )


def test_control_group_has_exact_size_per_stratum(spark, data_dir):
    sql = f"""SELECT hcp_id, persona, state FROM ({spec_sql("persona")})
              JOIN ({spec_sql("roster_canonical")}) USING (hcp_id) WHERE status = 'Active'"""
    active_hcps = fetch_sql_rows(data_dir, sql)
    stratum_sizes = Counter(row[1:] for row in active_hcps)
    assignments = rows_of(control_group_sample(spark, data_dir))
    expected = [
        (*row, stratum_sizes[row[1:]], -(-stratum_sizes[row[1:]] // 10))
        for row in active_hcps
    ]
    assert_same_rows([row[:5] for row in assignments], expected)
    control_counts = Counter(row[1:3] for row in assignments if row[5])
    assert control_counts == {
        stratum: -(-size // 10) for stratum, size in stratum_sizes.items()
    }


def test_control_sample_depends_on_seed_not_partitioning(spark):
    scored_df = spark.range(5000).selectExpr(
        "lpad(id, 4, '0') AS hcp_id",
        "'P' AS persona",
        "'S' AS state",
        "'Active' AS status",
    )

    def sample_control_ids(df, seed):
        return {
            row.hcp_id
            for row in sample_control_group(df, seed).filter("is_control").collect()
        }

    control_ids = sample_control_ids(scored_df, 1)
    assert control_ids == sample_control_ids(scored_df.repartition(7), 1)
    assert 20 < len(control_ids & sample_control_ids(scored_df, 2)) < 90
    assert 200 < sum(hcp_id < "2500" for hcp_id in control_ids) < 300


def fit_least_squares(observations):
    data = np.array(observations, dtype=float)
    design_matrix = np.c_[np.ones(len(data)), data[:, 1:]]
    sales = data[:, 0]
    if (
        len(data) < 30
        or np.ptp(sales) < 1e-9
        or np.linalg.matrix_rank(design_matrix) < 4
    ):
        return [None] * 5
    coefficients = np.linalg.lstsq(design_matrix, sales, rcond=None)[0]
    return [
        *coefficients.tolist(),
        float(1 - np.var(sales - design_matrix @ coefficients) / np.var(sales)),
    ]


def test_response_fit_matches_least_squares(spark, data_dir):
    def build_quarterly_sql(measure, table, date_col, condition="true"):
        return f"""(SELECT hcp_id, date_trunc('quarter', {date_col}) AS quarter, {measure} FROM {table}
                    WHERE {date_col} IS NOT NULL AND {condition} GROUP BY 1, 2)"""

    sales_sql = build_quarterly_sql(
        "sum(our_brand_sales) AS s", "weekly_sales", "week_start"
    )
    is_actual_call = "record_type = 'Actual'"
    calls_sql = build_quarterly_sql(
        "sum(actual_calls) AS c", "field_calls", "call_date", is_actual_call
    )
    opens_sql = build_quarterly_sql(
        "count(*) AS o", "email_activity", "event_date", "activity_status = 'Opened'"
    )
    kol_sql = build_quarterly_sql("count(*) AS k", "kol_events", "event_date")
    sql = f"""SELECT specialty, list([coalesce(x, 0) FOR x IN [s, c, o, k]])
              FROM {sales_sql} JOIN ({spec_sql("roster_canonical")}) USING (hcp_id)
              LEFT JOIN {calls_sql} USING (hcp_id, quarter) LEFT JOIN {opens_sql} USING (hcp_id, quarter)
              LEFT JOIN {kol_sql} USING (hcp_id, quarter) GROUP BY 1"""
    expected = [
        (specialty, len(rows), *fit_least_squares(rows))
        for specialty, rows in fetch_sql_rows(data_dir, sql)
    ]
    assert_same_rows(rows_of(promotion_response_fit(spark, data_dir)), expected)


def test_response_fit_is_null_without_a_unique_solution(spark):
    rng = random.Random(2)
    base_rows = [[float(rng.randrange(7)) for _ in range(4)] for _ in range(30)]
    groups = {
        "fine": base_rows,
        "too few": base_rows[:29],
        "constant sales": [
            [rng.choice([0.3, 0.1 + 0.2]), *row[1:]] for row in base_rows
        ],
        "no events": [[*row[:3], 0.0] for row in base_rows],
        "dependent": [[*row[:3], 3 * row[1] + row[2] + 1] for row in base_rows],
    }
    observations_df = create_small_dataframe(
        spark,
        [(name, *row) for name, rows in groups.items() for row in rows],
        "hcp_id string, sales double, calls double, opens double, events double",
    )
    hcps_df = create_small_dataframe(
        spark, [(name, name) for name in groups], "hcp_id string, specialty string"
    )
    expected = [
        (name, len(rows), *fit_least_squares(rows)) for name, rows in groups.items()
    ]
    assert [row[0] for row in expected if row[2] is not None] == ["fine"]
    assert_same_rows(rows_of(fit_response(hcps_df, observations_df)), expected)
