"""Recommend campaigns for each HCP based on what its peer group opened.

Raw open rates would favour campaigns sent to highly engaged recipients, so campaigns are ranked by
lift: actual opens divided by the opens expected from the recipients' baseline open rates. Peer
group lift is shrunk towards the global lift when the group has little data for the campaign.
Running campaigns rank first, since an ended campaign would have to be relaunched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hcplens.functions.columns import any_row, all_not_null
from hcplens.functions.dates import date_literal
from hcplens.functions.labels import is_active, is_opened, is_sent, is_unsubscribed
from hcplens.functions.text import ascii_lower
from hcplens.operators.joins import lookup_join, broadcast_or_skew_join, union_by_name
from hcplens.operators.ordering import top_n_per_group
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.sources.schemas import EMAIL, ROSTER
from hcplens.sources.tables import read_tables
from hcplens.workspace import materialise, materialise_as_table

NUM_RECOMMENDATIONS = 5

# A campaign is running if it was sent within this many days of the latest send of any campaign.
CAMPAIGN_ACTIVE_DAYS = 14

# Prior strengths: the sample size at which observed data and the global estimate have equal weight.
OPEN_RATE_PRIOR_CAMPAIGNS = 4
LIFT_PRIOR_OPENS = 20


def get_campaign_recipients(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per HCP and campaign, so a shared mailbox counts only once.

    Events with a null campaign are kept, since they may include an unsubscribe request.
    """
    return (
        events.filter(all_not_null("hcp_id"))
        .groupBy("hcp_id", "campaign_id")
        .agg(
            any_row(is_opened()).cast("int").alias("opened"),
            any_row(is_unsubscribed()).alias("unsubscribed"),
            F.max(F.when(is_sent(), F.to_date("event_date"))).alias("last_sent"),
        )
    )


def build_recipient_profiles(hcps: DataFrame, recipients: DataFrame) -> DataFrame:
    """Compute each HCP's normalised specialty (``peers``) and smoothed open rate (``habit``)."""
    opened = F.when(all_not_null("campaign_id"), F.col("opened"))
    counts = recipients.groupBy("hcp_id").agg(
        F.count("campaign_id").alias("received"),
        F.sum(opened).alias("opens"),
        F.max("unsubscribed").alias("unsubscribed"),
    )
    prior_opens = recipients.agg(F.avg(opened)).scalar() * OPEN_RATE_PRIOR_CAMPAIGNS
    open_rate = (F.col("opens") + prior_opens) / (
        F.col("received") + OPEN_RATE_PRIOR_CAMPAIGNS
    )
    peer_group = ascii_lower(F.trim("specialty"))
    return (
        hcps.join(counts, "hcp_id", "left")
        .fillna({"received": 0, "opens": 0, "unsubscribed": False})
        .withColumns({"peers": peer_group, "habit": open_rate})
        .select("hcp_id", "status", "received", "unsubscribed", "peers", "habit")
    )


def _add_global_peer_group(df: DataFrame) -> DataFrame:
    """Emit each row for its own peer group and for the global group (null ``peers``)."""
    return df.withColumn(
        "peers", F.explode(F.array_distinct(F.array("peers", F.lit(None))))
    )


def rank_campaigns_by_peer_group(
    interactions: DataFrame, running_days: int
) -> DataFrame:
    """Return the campaigns each peer group opened, with their ``lift`` and rank (``place``)."""
    campaign_stats = interactions.groupBy("peers", "campaign_id").agg(
        F.sum("opened").alias("opens"),
        F.sum("habit").alias("expected"),
        F.max("last_sent").alias("last_sent"),
    )
    opens = F.col("opens")
    expected = F.col("expected")
    prior = LIFT_PRIOR_OPENS
    global_lift = F.max(F.when(F.isnull("peers"), (opens + prior) / (expected + prior)))
    campaign_window = Window.partitionBy("campaign_id")
    lift = (opens + global_lift.over(campaign_window) * prior) / (expected + prior)
    latest_send_date = interactions.agg(F.max("last_sent")).first()[0]
    idle_days = F.datediff(date_literal(latest_send_date), "last_sent")
    rank_window = Window.partitionBy("peers").orderBy(
        F.desc("is_running"), F.desc("lift"), "campaign_id"
    )
    # Round the lift so that floating-point summation order cannot break ties.
    return (
        campaign_stats.withColumn("lift", F.round(lift, 9))
        .withColumn("last_sent", F.max("last_sent").over(campaign_window))
        .withColumn(
            "is_running", all_not_null("last_sent") & (idle_days <= running_days)
        )
        .filter(opens > 0)
        .withColumn("place", F.row_number().over(rank_window).cast("long"))
        .drop("opens", "expected")
    )


def _find_available_ranks(
    targets: DataFrame, excluded_ranks: DataFrame, count: int
) -> DataFrame:
    """Return the first ``count`` non-excluded ranks for each HCP and peer group in ``targets``.

    The n-th available rank is n plus the number of excluded ranks that are preceded by fewer than
    n available ranks.
    """
    group_keys = ["hcp_id", "peers"]
    num_excluded = F.count("place").over(
        Window.partitionBy(*group_keys).orderBy("place")
    )
    available_ranks = (
        F.count_if(F.col("free_before") < n) + n for n in range(1, count + 1)
    )
    return (
        union_by_name(
            [targets.select(*group_keys), excluded_ranks.select(*group_keys, "place")]
        )
        .withColumn("free_before", F.col("place") - num_excluded)
        .groupBy(*group_keys)
        .agg(F.array(*available_ranks).alias("places"))
        .select(*group_keys, F.explode("places").alias("place"))
    )


def recommend_campaigns(
    hcps: DataFrame,
    events: DataFrame,
    count: int = NUM_RECOMMENDATIONS,
    running_days: int = CAMPAIGN_ACTIVE_DAYS,
) -> DataFrame:
    """Return the top ``count`` campaigns that each Active HCP has not yet received.

    Running campaigns rank above ended ones. Within each tier, campaigns opened by the HCP's peer
    group rank above those from the global ranking. HCPs that have ever unsubscribed are flagged so
    their recommendations go to the field force instead of being emailed. Candidate ranks are
    derived from the ranks of received campaigns, which avoids a cross join of HCPs and campaigns.
    """
    recipients = materialise(get_campaign_recipients(events))
    profiles = materialise_as_table(build_recipient_profiles(hcps, recipients))
    received = recipients.filter(all_not_null("campaign_id")).drop("unsubscribed")
    interactions = materialise_as_table(
        _add_global_peer_group(lookup_join(received, profiles, ["hcp_id"]))
    )
    rankings = materialise_as_table(
        rank_campaigns_by_peer_group(interactions, running_days)
    )

    # For an HCP that has received n campaigns, only the top n + count ranks are relevant.
    excluded_ranks = broadcast_or_skew_join(
        interactions.filter(is_active()), rankings, ["peers", "campaign_id"]
    ).filter(F.col("place") <= F.col("received") + count)
    available_ranks = _find_available_ranks(
        _add_global_peer_group(profiles.filter(is_active())), excluded_ranks, count
    )
    candidates = (
        broadcast_or_skew_join(
            materialise_as_table(available_ranks), rankings, ["peers", "place"]
        )
        .withColumn("from_peers", all_not_null("peers"))
        .groupBy("hcp_id", "campaign_id", "last_sent", "is_running")
        .agg(
            F.max("from_peers").alias("from_peers"),
            F.max_by("lift", "from_peers").alias("lift"),
        )
    )
    order_by = [
        F.desc("is_running"),
        F.desc("from_peers"),
        F.desc("lift"),
        "campaign_id",
    ]
    top_campaigns = top_n_per_group(
        candidates, ["hcp_id"], order_by, count, "recommendation_rank"
    )
    return top_campaigns.join(profiles, "hcp_id").select(
        "hcp_id",
        "recommendation_rank",
        "campaign_id",
        "lift",
        F.least(F.col("habit") * F.col("lift"), F.lit(1)).alias("open_probability"),
        F.when(F.col("from_peers"), "same specialty")
        .otherwise("all HCPs")
        .alias("learned_from"),
        "last_sent",
        "is_running",
        "unsubscribed",
    )


def campaign_recommendations(
    spark: SparkSession, data_dir: str, running_days: int = CAMPAIGN_ACTIVE_DAYS
) -> DataFrame:
    """Recommend five unseen campaigns for each Active HCP, based on what similar HCPs opened."""
    roster, events = read_tables(spark, data_dir, ROSTER, EMAIL)
    return recommend_campaigns(
        build_canonical_roster(roster), events, running_days=running_days
    )
