"""Test generic operators against brute-force results on inputs with hot keys, ties and nulls."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hcplens.operators import neighbours
from hcplens.operators.components import connected_components
from hcplens.operators.joins import lookup_join
from hcplens.operators.neighbours import nearest_neighbours
from hcplens.operators.ordering import latest_per_key, with_running_totals
from hcplens.operators.panel import fit_panel
from hcplens.operators.quantiles import exact_quantiles, exact_quantiles_by_group
from hcplens.operators.typos import find_pairs_within_one_edit
from hcplens.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, get_executed_plan, rows_of, settings


def quintiles(values):
    ordered = sorted(values)
    return [ordered[-(-k * len(ordered) // 5) - 1] for k in range(1, 5)]


@pytest.mark.parametrize(
    "values",
    [
        pytest.param([7.5], id="single"),
        pytest.param([0.0, 190.0, 260.0], id="three"),
        pytest.param([0.0] * 900 + [float(n) for n in range(100)], id="mostly zero"),
        pytest.param(
            [(n * 7919 % 5003 - 2500) / 100 for n in range(5003)], id="both signs"
        ),
        pytest.param(
            [1e6 + n * 1e-9 for n in range(3000)] + [1e6 + 900], id="very close"
        ),
        pytest.param(
            [-math.inf, -1e300, -0.0, 0.0, 5e-324, 1e300, math.inf] * 3, id="extremes"
        ),
    ],
)
def test_exact_quantiles_match_order_statistics(spark, values):
    df = create_small_dataframe(
        spark, [(value,) for value in [*values, None, math.nan]], "x double"
    )
    assert exact_quantiles(df, "x", 5) == quintiles(values)
    by_group = exact_quantiles_by_group(df.withColumn("g", F.lit(1)), "g", "x", 5)
    assert rows_of(by_group) == [(1, quintiles(values))]


def test_exact_quantiles_handle_groups_and_empty_input(spark):
    rng = random.Random(3)
    groups = {
        size: [rng.lognormvariate(5, 0.1) for _ in range(size)] for size in (1, 2, 999)
    }
    df = create_small_dataframe(
        spark, [(g, x) for g, xs in groups.items() for x in xs], "g int, x double"
    )
    result = dict(rows_of(exact_quantiles_by_group(df, "g", "x", 5)))
    assert result == {group: quintiles(values) for group, values in groups.items()}
    assert exact_quantiles(df.filter("false"), "x", 5) == []


@pytest.mark.parametrize("within", [["g"], []])
def test_running_totals_accumulate_across_partitions(spark, within):
    rng = random.Random(5)
    groups = ["hot"] * 300 + [None] * 200 + [f"g{n % 30}" for n in range(100)]
    rows = [(group, n, rng.randrange(-3, 9)) for n, group in enumerate(groups)]
    rng.shuffle(rows)

    totals, expected = Counter(), []
    for group, n, amount in sorted(rows, key=lambda row: -row[1]):
        totals[group if within else None] += amount
        expected.append((group, n, amount, totals[group if within else None]))
    expected = [(*row, totals[row[0] if within else None]) for row in expected]

    input_df = create_small_dataframe(spark, rows, "g string, n int, x int")
    result_df = with_running_totals(
        input_df, {"total": F.col("x")}, [F.desc("n")], within
    )
    assert_same_rows(rows_of(result_df), expected)


def test_running_totals_distribute_single_group_across_partitions(spark):
    df = spark.range(4000).withColumn("g", F.lit("only"))
    ranked_df = with_running_totals(df, {"rank": F.lit(1)}, ["id"], ["g"])
    rows = (
        ranked_df.withColumn("task", F.spark_partition_id())
        .filter("rank = id + 1")
        .collect()
    )
    partition_sizes = Counter(row.task for row in rows)
    assert sum(partition_sizes.values()) == 4000
    assert max(partition_sizes.values()) < 3500


def test_latest_per_key_treats_null_versions_as_oldest(spark):
    rows = [
        ("a", None, None),
        ("a", 1, 5),
        ("a", 1, 6),
        ("a", 1, 6),
        (None, None, None),
    ]
    input_df = create_small_dataframe(spark, rows, "k string, time int, id int")
    latest_df = latest_per_key(input_df, ["k"], ["time", "id"])
    assert_same_rows(rows_of(latest_df), [("a", 1, 6), (None, None, None)])


def test_lookup_join_allows_aqe_skew_join_against_aggregate(spark):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS k", "uuid() AS pad"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_conf):
        joined_df = lookup_join(df, df.groupBy("k").count(), ["k"], "left")
        assert "skew=true" in get_executed_plan(joined_df)
        assert joined_df.filter("count = 10000").count() == 10_000


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = random.Random(7)
    chain = rng.sample(range(100, 400), 300)
    star = [(999, leaf) for leaf in range(500, 700)]
    edges = [*itertools.pairwise(chain), *star, (1, 1), (2, 3), (3, 2), (4, None)]
    edges_df = create_small_dataframe(spark, edges, "a int, b int")
    expected = [
        *((node, 100) for node in range(101, 400)),
        *((node, 500) for node in [*range(501, 700), 999]),
        (3, 2),
    ]
    assert_same_rows(rows_of(connected_components(edges_df, "a", "b")), expected)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, left in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(target, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def test_pairs_within_one_edit_match_brute_force(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices("aab😀é", k=rng.randint(1, 5))) for _ in range(150)]
    texts += (
        ["same"] * 25
        + ["some"] * 9
        + ["x" * 300 + suffix for suffix in ("a", "b", "", "cc")]
    )
    rows = [(f"k{n:03d}", text, rng.choice("ppq")) for n, text in enumerate(texts)]
    expected = [
        (a[0], b[0], edit_distance(a[1], b[1]))
        for a, b in itertools.combinations(rows, 2)
        if a[2] == b[2] and edit_distance(a[1], b[1]) <= 1
    ]
    input_df = create_small_dataframe(
        spark, rows, "id string, name string, town string"
    )
    result_df = find_pairs_within_one_edit(
        input_df, "id", "name", ["town"], rows_per_chunk=4
    )
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.parametrize("point_count", [0, 2, 900])
def test_nearest_neighbours_are_exact(spark, monkeypatch, point_count):
    # With this limit the upper tree levels are broadcast and the leaves are not.
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_BOXES", 50)
    rng = random.Random(13)

    def sample_point():
        stddev = rng.choice([0, 0.001, 1, 1, 50])
        return rng.gauss(0, stddev), rng.gauss(0, stddev), float(rng.randrange(2))

    queries = [(f"q{n}", *sample_point()) for n in range(80)]
    points = [(f"p{n}", *sample_point()) for n in range(point_count)]
    expected = [
        (query[0], rank, key, distance)
        for query in queries
        for rank, (distance, key) in enumerate(
            sorted((math.dist(query[1:], point[1:]), point[0]) for point in points)[:4],
            1,
        )
    ]
    schema = "id string, a double, b double, c double"
    result_df = nearest_neighbours(
        create_small_dataframe(spark, queries, schema),
        create_small_dataframe(spark, points, schema),
        "id",
        "abc",
        4,
    )
    assert_same_rows(rows_of(result_df), expected)


def test_panel_fit_matches_dummy_variable_regression(spark):
    rng = np.random.default_rng(17)
    units = np.repeat(np.arange(40), 5)
    periods = np.tile(np.arange(5), 40)
    x = rng.normal(size=(200, 2)) * [1, 1000] + units[:, None]
    y = x @ [2, -0.01] + 5 * units + periods**2 + rng.normal(size=200)
    design = np.c_[x, np.eye(40)[units], np.eye(5)[periods][:, 1:]]
    solution = np.linalg.lstsq(design, y, rcond=None)[0]
    scores = np.eye(40)[units].T @ (design * (y - design @ solution)[:, None])
    inverse = np.linalg.inv(design.T @ design)

    rows = list(
        zip(units.tolist(), periods.tolist(), *x.T.tolist(), [3.0] * 200, y.tolist())
    )
    panel_df = create_small_dataframe(
        spark, rows, "u int, t int, a double, b double, flat double, y double"
    )
    fit = fit_panel(panel_df, "u", "t", "y", ["a", "b", "flat"])
    assert fit.varies.tolist() == [True, True, False]
    assert fit.coefficients == pytest.approx([*solution[:2], 0])
    assert fit.covariance[:2, :2] == pytest.approx(
        (inverse @ scores.T @ scores @ inverse)[:2, :2]
    )
