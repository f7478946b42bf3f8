"""Test the KOL event network against dense linear algebra, BFS and known communities."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from hcplens.plans.kol import network
from hcplens.plans.kol.network import (
    hops_to_leaders,
    influence_rank,
    kol_communities,
    kol_influence_rank,
    kol_reach_hops,
    meeting_circles,
)
from hcplens.sources.schemas import KOL
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_table_df,
    rows_of,
    fetch_sql_rows,
    lower_hot_key_thresholds,
)

ATTENDED = """SELECT DISTINCT hcp_id, event_id FROM kol_events
              WHERE hcp_id IS NOT NULL AND event_id IS NOT NULL"""


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def kol_rows(spark, edges):
    return create_table_df(
        spark, KOL, [(*edge, None, None, None, None) for edge in edges]
    )


def edge_case_network():
    """Build edges for a high-degree HCP, a large event with a long chain, and an isolated HCP."""
    edges = [(hcp, f"talk{n}") for n in range(60) for hcp in ("speaker", f"guest{n}")]
    edges += [(f"guest{n}", "congress") for n in range(55, 200)]
    chain = ["guest199", *(f"link{n}" for n in range(12))]
    edges += [(hcp, f"chat{n}") for n in range(12) for hcp in chain[n : n + 2]]
    return [*edges, ("loner", "solo")]


def assert_influence_exact(result, edges):
    hcps, events = (sorted({edge[side] for edge in edges}) for side in (0, 1))
    incidence = np.zeros((len(hcps), len(events)))
    for hcp, event in edges:
        incidence[hcps.index(hcp), events.index(event)] = 1
    transition = (incidence / incidence.sum(1, keepdims=True)) @ (
        incidence / incidence.sum(0)
    ).T
    expected = np.linalg.solve(
        np.eye(len(hcps)) - 0.85 * transition.T, np.full(len(hcps), 0.15)
    )
    result = sorted(rows_of(result))
    assert [row[:2] for row in result] == list(zip(hcps, incidence.sum(1)))
    assert [row[2] for row in result] == pytest.approx(expected.tolist(), rel=0.01)


def test_influence_is_within_one_percent_of_exact_pagerank(spark, data_dir):
    assert_influence_exact(
        kol_influence_rank(spark, data_dir), fetch_sql_rows(data_dir, ATTENDED)
    )


def test_influence_handles_skewed_graph_with_duplicate_edges(spark):
    edges = edge_case_network()
    assert_influence_exact(influence_rank(kol_rows(spark, edges * 2)), edges)


def bfs_from_each_leader(edges, leader_count):
    events = defaultdict(set)
    attendees = defaultdict(set)
    for hcp, event in edges:
        events[hcp].add(event)
        attendees[event].add(hcp)
    leader_distances = defaultdict(list)
    for leader in sorted(events, key=lambda hcp: (-len(events[hcp]), hcp))[
        :leader_count
    ]:
        visited, frontier, hops = set(), {leader}, 0
        while frontier:
            for hcp in frontier:
                leader_distances[hcp].append((hops, leader))
            visited |= frontier
            frontier = {
                neighbour
                for hcp in frontier
                for event in events[hcp]
                for neighbour in attendees[event]
            } - visited
            hops += 1
    return [(hcp, *min(leader_distances[hcp], default=(None, None))) for hcp in events]


def test_hops_match_reference_bfs(spark, data_dir):
    expected = bfs_from_each_leader(fetch_sql_rows(data_dir, ATTENDED), 10)
    assert_same_rows(rows_of(kol_reach_hops(spark, data_dir)), expected)


def test_hops_have_no_depth_limit(spark):
    edges = edge_case_network()
    expected = bfs_from_each_leader(edges, 1)
    assert ("link11", 14, "speaker") in expected and ("loner", None, None) in expected
    assert_same_rows(
        rows_of(hops_to_leaders(kol_rows(spark, edges), leaders=1)), expected
    )


def test_recovers_known_communities_despite_high_degree_nodes(spark):
    rng = random.Random(4)
    communities = [[f"c{community}-{n}" for n in range(12)] for community in range(8)]
    visitors = [f"visitor{n}" for n in range(150)]
    edges = [(None, "congress0"), ("c0-0", None)]
    for index, members in enumerate(communities):
        edges += [
            (hcp, f"e{index}-{n}") for n in range(12) for hcp in rng.sample(members, 6)
        ]
        edges += [("speaker", f"e{index}-0"), *((hcp, "congress0") for hcp in members)]
    edges += [(hcp, "congress0") for hcp in visitors]

    result = meeting_circles(kol_rows(spark, edges)).collect()
    members = defaultdict(set)
    for row in result:
        members[row.community_id].add(row.hcp_id)
    assert sorted(sorted(group - {"speaker"}) for group in members.values()) == sorted(
        map(sorted, communities)
    )
    assert all(row.community_size == len(members[row.community_id]) for row in result)
    assert all(community_id in group for community_id, group in members.items())
    assert sorted(
        meeting_circles(kol_rows(spark, edges[::-1] * 2)).collect()
    ) == sorted(result)


def test_most_frequent_co_attendees_share_a_community(spark, medium_dir):
    attendees = defaultdict(list)
    pair_counts = defaultdict(int)
    for hcp, event in sorted(fetch_sql_rows(medium_dir, ATTENDED)):
        attendees[event].append(hcp)
    for hcp_ids in attendees.values():
        for pair in combinations(hcp_ids, 2):
            pair_counts[pair] += 1
    result = kol_communities(spark, medium_dir).collect()
    labels = {row.hcp_id: row.community_id for row in result}
    frequent_pairs = [pair for pair, count in pair_counts.items() if count >= 3]
    same_community_count = sum(
        labels.get(a, a) == labels.get(b, b) for a, b in frequent_pairs
    )
    assert same_community_count >= 0.85 * len(frequent_pairs)
    assert max(row.community_size for row in result) <= 0.25 * len(result)


def test_label_propagation_runs_until_full_convergence(spark, monkeypatch):
    """Hundreds of pairs converge immediately, while a chain propagates one HCP per iteration."""
    edges = [
        (f"pair{n}{side}", f"p{n}-{k}")
        for n in range(400)
        for side in "ab"
        for k in (0, 1)
    ]
    edges += [(f"chain{n + k:02d}", f"c{n}") for n in range(8) for k in range(3)]
    calls, original_vote = [], network._vote
    monkeypatch.setattr(
        network, "_vote", lambda *args: calls.append(args) or original_vote(*args)
    )
    meeting_circles(kol_rows(spark, edges))
    change_counts = [
        original_vote(*args).filter("moved").count() for args in calls[-2:]
    ]
    assert 0 < change_counts[0] < 8 and change_counts[1] == 0


def test_empty_input_returns_no_communities(spark, empty_dir):
    assert kol_communities(spark, empty_dir).isEmpty()


def collect_join_strategies(spark, monkeypatch, job):
    """Return the join strategies ``job`` uses on a graph small enough to be auto-broadcast."""
    plans = []

    def with_plan_capture(materialise_fn):
        return lambda df: plans.append(get_executed_plan(df)) or materialise_fn(df)

    for name in ("materialise", "materialise_as_table"):
        monkeypatch.setattr(network, name, with_plan_capture(getattr(network, name)))
    edges = [
        (f"pair{n}{side}", f"p{n}-{k}")
        for n in range(8)
        for side in "ab"
        for k in (0, 1)
    ]
    plans.append(get_executed_plan(job(kol_rows(spark, edges))))
    return set(re.findall(r"\w+Join\b", " ".join(plans)))


@pytest.mark.parametrize("job", [meeting_circles, hops_to_leaders])
def test_communities_and_hops_avoid_broadcast_joins(spark, monkeypatch, job):
    assert collect_join_strategies(spark, monkeypatch, job) == {"SortMergeJoin"}


def test_influence_rank_avoids_broadcast_joins(spark, monkeypatch):
    assert collect_join_strategies(spark, monkeypatch, influence_rank) == {
        "SortMergeJoin"
    }


@pytest.mark.parametrize("job", [influence_rank, meeting_circles, hops_to_leaders])
def test_hot_key_handling_avoids_broadcast_joins(spark, monkeypatch, job):
    lower_hot_key_thresholds(monkeypatch)
    assert collect_join_strategies(spark, monkeypatch, job) == {"SortMergeJoin"}
