"""Graph algorithms on the network of HCPs who attend the same KOL events.

The graph is kept bipartite because a large congress would produce billions of attendee pairs. Each
iteration sends values from HCPs to their events, aggregates per event and sends the result back, so
its cost scales with the number of attendances. Every iteration is materialised to shared storage.

All joins are shuffle joins. Spark sizes a materialised result from an estimate or its compressed
size, and would otherwise collect and broadcast much of the graph on every iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null, total
from hcplens.functions.measures import integer_divide
from hcplens.operators.joins import hot_keys, lookup_join, union_by_name
from hcplens.plans.kol.features import deduplicate_attendances
from hcplens.sources.schemas import KOL
from hcplens.sources.tables import read_table
from hcplens.workspace import materialise, materialise_as_table, run_concurrently

DAMPING = 0.85
INFLUENCE_TOLERANCE = 0.01

NUM_LEADERS = 10

# Merge BFS frontiers once this many accumulate, to cap the number of tables unioned in one plan.
MAX_UNMERGED_FRONTIERS = 8

MIN_MEETINGS = 2

# Total vote weight an event splits among its attendees. Votes are integers so that ties are exact.
EVENT_WEIGHT = math.lcm(*range(1, 23))
# An event's first vote for a label may be the attendee's own, so it is down-weighted.
FIRST_VOTE, FURTHER_VOTE = 1, 10


@dataclass(frozen=True)
class _AttendanceGraph:
    """Bipartite HCP-event graph with its hot keys (frequent speakers and large congresses)."""

    links: DataFrame
    hot_hcps: list[int]
    hot_events: list[int]

    @classmethod
    def of(cls, kol: DataFrame) -> _AttendanceGraph:
        """Build the graph from the deduplicated attendances in a KOL feed."""
        links = deduplicate_attendances(kol).select("hcp_id", "event_id")
        hot_key_tasks = (
            partial(hot_keys, kol, [key]) for key in ("hcp_id", "event_id")
        )
        return cls(
            *run_concurrently(
                kol.sparkSession, partial(materialise, links), *hot_key_tasks
            )
        )

    def events_per_hcp(self) -> DataFrame:
        """Return each HCP's event count as ``events``."""
        return self.links.groupBy("hcp_id").agg(F.count("*").alias("events"))

    def from_hcps(self, per_hcp: DataFrame, how: str = "inner") -> DataFrame:
        """Join per-HCP values onto the links."""
        return lookup_join(
            self.links, per_hcp, ["hcp_id"], how, self.hot_hcps, shuffle=True
        )

    def from_events(self, per_event: DataFrame, how: str = "inner") -> DataFrame:
        """Join per-event values onto the links."""
        return lookup_join(
            self.links, per_event, ["event_id"], how, self.hot_events, shuffle=True
        )


def influence_rank(kol: DataFrame, tolerance: float = INFLUENCE_TOLERANCE) -> DataFrame:
    """Compute PageRank for a random walk from HCP to event to attendee.

    ``influence`` averages 1. Iteration stops once no HCP's absolute residual exceeds ``tolerance``
    times the teleport probability, which bounds the relative error of every value by ``tolerance``.
    """
    network = _AttendanceGraph.of(kol)
    teleport_prob = 1 - DAMPING
    degrees = network.events_per_hcp()
    relative_degree = F.col("events") / degrees.agg(F.avg("events")).scalar()
    state = materialise(
        degrees.withColumns(
            {"guess": relative_degree * DAMPING + teleport_prob, "step": F.lit(0.0)}
        )
    )
    for momentum, gain in _chebyshev_weights(teleport_prob, 1.0):
        state = materialise(
            _with_inflow(network, state)
            .withColumn("influence", F.col("inflow") * DAMPING + teleport_prob)
            .withColumn("residual", F.col("influence") - F.col("guess"))
            .withColumn("step", F.col("step") * momentum + F.col("residual") * gain)
            .withColumn("guess", F.col("guess") + F.col("step"))
        )
        if state.filter(F.abs("residual") > tolerance * teleport_prob).isEmpty():
            break
    return state.select(
        "hcp_id",
        "events",
        F.greatest("influence", F.lit(teleport_prob)).alias("influence"),
    )


def _with_inflow(network: _AttendanceGraph, state: DataFrame) -> DataFrame:
    """Distribute each rank estimate (``guess``) via events to attendees and sum it as ``inflow``."""
    event_contributions = (
        network.from_hcps(state)
        .groupBy("event_id")
        .agg(F.avg(F.col("guess") / F.col("events")).alias("share"))
    )
    state_aggs = (F.max(column).alias(column) for column in ("events", "guess", "step"))
    return (
        union_by_name([state, network.from_events(event_contributions)])
        .groupBy("hcp_id")
        .agg(*state_aggs, F.sum("share").alias("inflow"))
    )


def _chebyshev_weights(
    lambda_min: float, lambda_max: float
) -> Iterator[tuple[float, float]]:
    """Yield the weights of the previous step and the residual for each Chebyshev iteration.

    The walk is reversible, so its linear system has real eigenvalues between the given bounds.
    Exploiting this takes about a fifth as many iterations as plain power iteration.
    """
    centre = (lambda_max + lambda_min) / 2
    radius = (lambda_max - lambda_min) / 2
    rho = radius / centre
    yield 0.0, 1 / centre
    while True:
        previous_rho = rho
        rho = 1 / (2 * centre / radius - rho)
        yield rho * previous_rho, 2 * rho / radius


def hops_to_leaders(kol: DataFrame, leaders: int = NUM_LEADERS) -> DataFrame:
    """Run a multi-source breadth-first search (BFS) from the HCPs with the most attendances.

    Visited events are pruned from the graph. Few links remain after the first few hops, so
    traversing a long path does not require a full scan per hop.
    """
    unvisited = _AttendanceGraph.of(kol)
    degrees = unvisited.events_per_hcp()
    frontier = materialise(
        degrees.orderBy(F.desc("events"), "hcp_id")
        .limit(leaders)
        .select(
            "hcp_id", F.lit(0).alias("hops"), F.col("hcp_id").alias("nearest_leader_id")
        )
    )
    frontiers = [frontier]
    nearest_leader = F.min("nearest_leader_id").alias("nearest_leader_id")
    for hops in count(1):
        visited_events = (
            unvisited.from_hcps(frontier).groupBy("event_id").agg(nearest_leader)
        )
        marked_links = materialise_as_table(
            unvisited.from_events(visited_events, "left")
        )
        visited_links = marked_links.filter(all_not_null("nearest_leader_id"))
        if visited_links.isEmpty():
            break
        # HCPs from the previous frontier reappear here, but have no unvisited events to expand.
        frontier = visited_links.groupBy("hcp_id").agg(
            F.lit(hops).alias("hops"), nearest_leader
        )
        remaining_links = marked_links.filter(F.isnull("nearest_leader_id")).drop(
            "nearest_leader_id"
        )
        unvisited = replace(unvisited, links=remaining_links)
        frontiers.append(frontier)
        if len(frontiers) == MAX_UNMERGED_FRONTIERS:
            frontiers = [materialise_as_table(_merge_frontiers(frontiers))]
    return degrees.select("hcp_id").join(
        _merge_frontiers(frontiers).hint("merge"), "hcp_id", "left"
    )


def _merge_frontiers(frontiers: list[DataFrame]) -> DataFrame:
    first_visit = F.min(F.struct("hops", "nearest_leader_id")).alias("first")
    return (
        union_by_name(frontiers)
        .groupBy("hcp_id")
        .agg(first_visit)
        .select("hcp_id", "first.*")
    )


def meeting_circles(kol: DataFrame) -> DataFrame:
    """Detect communities of HCPs who repeatedly attend the same events, using label propagation.

    Each HCP with at least two events starts with a unique label (``circle``). In each iteration, an
    event votes for the most common label among its attendees, weighted by their share of the event
    so that large congresses carry little weight. Each HCP then adopts the label with the highest
    total weight. Ties break deterministically towards the label whose seed HCP has more events.

    Iteration stops when no label changes and cannot oscillate. An event's vote weight is the slope
    of a convex function of its largest community's size, so switching to a higher-weight label
    increases the sum of these functions regardless of concurrent updates. Switching on a tie cannot
    decrease the sum and always moves in one direction through the tie-break order.

    Returns one row per member: an HCP who shared at least two events with others in its community.
    ``community_id`` is the id of the member with the most such events, who is the suggested host.
    """
    network, circles = _initialise_communities(kol)
    return _get_community_members(network, _propagate_labels(network, circles))


def _initialise_communities(kol: DataFrame) -> tuple[_AttendanceGraph, DataFrame]:
    """Return the subgraph of repeat attendees and a unique initial label for each."""
    full_network = _AttendanceGraph.of(kol)
    repeat_attendees = full_network.events_per_hcp().filter(
        F.col("events") >= MIN_MEETINGS
    )
    event_sizes = full_network.links.groupBy("event_id").agg(
        F.count("*").alias("attendees")
    )
    network = replace(
        full_network, links=full_network.from_hcps(repeat_attendees, "left_semi")
    )
    network = replace(
        network, links=materialise_as_table(network.from_events(event_sizes))
    )
    initial_label = F.struct(F.negative("events").alias("rank"), "hcp_id")
    return network, materialise(
        repeat_attendees.select("hcp_id", initial_label.alias("circle"))
    )


def _propagate_labels(network: _AttendanceGraph, circles: DataFrame) -> DataFrame:
    while True:
        updated_labels = materialise(_vote(network, circles))
        circles = updated_labels.drop("moved")
        if updated_labels.filter("moved").isEmpty():
            return circles


def _vote(network: _AttendanceGraph, circles: DataFrame) -> DataFrame:
    votes = FIRST_VOTE + (F.count("*") - 1) * FURTHER_VOTE
    label_weight = votes * integer_divide(F.lit(EVENT_WEIGHT), F.max("attendees"))
    top_label = F.min(F.struct(F.negative("weight"), "circle"))["circle"]
    event_votes = (
        network.from_hcps(circles)
        .groupBy("event_id", "circle")
        .agg(label_weight.alias("weight"))
        .groupBy("event_id")
        .agg(top_label.alias("circle"), F.max("weight").alias("weight"))
    )
    return (
        union_by_name(
            [
                network.from_events(event_votes),
                circles.withColumn("present", F.lit(True)),
            ]
        )
        .groupBy("hcp_id", "circle")
        .agg(total("weight").alias("weight"), (F.count("present") == 0).alias("moved"))
        .groupBy("hcp_id")
        .agg(F.min(F.struct(F.negative("weight"), "circle", "moved")).alias("best"))
        .select("hcp_id", "best.circle", "best.moved")
    )


def _get_community_members(network: _AttendanceGraph, circles: DataFrame) -> DataFrame:
    attendances = materialise(network.from_hcps(circles))
    join_keys = ["event_id", "circle"]
    co_attendance = attendances.groupBy(*join_keys).agg(
        (F.count("*") > 1).alias("in_company")
    )
    members = materialise(
        lookup_join(
            attendances,
            co_attendance,
            join_keys,
            hot=hot_keys(attendances, join_keys),
            shuffle=True,
        )
        .groupBy("hcp_id", "circle")
        .agg(
            F.count("*").alias("events"),
            F.count_if("in_company").alias("events_with_community"),
        )
        .filter(F.col("events_with_community") >= MIN_MEETINGS)
    )
    host_id = F.min(F.struct(F.negative("events_with_community"), "hcp_id"))["hcp_id"]
    communities = (
        members.groupBy("circle")
        .agg(host_id.alias("community_id"), F.count("*").alias("community_size"))
        .filter("community_size > 1")
    )
    hot_labels = hot_keys(members, ["circle"])
    return lookup_join(
        members, communities, ["circle"], hot=hot_labels, shuffle=True
    ).select(
        "hcp_id", "community_id", "community_size", "events", "events_with_community"
    )


def kol_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each attendee's influence, rewarding well-connected peers as well as attendance."""
    return influence_rank(read_table(spark, data_dir, KOL))


def kol_reach_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each attendee's nearest top-ten opinion leader and the distance in shared-event hops."""
    return hops_to_leaders(read_table(spark, data_dir, KOL))


def kol_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect co-attendance communities and a host for each, for planning peer programmes."""
    return meeting_circles(read_table(spark, data_dir, KOL))
