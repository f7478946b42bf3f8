"""Open propensity model: predict at send time how likely an email is to be opened."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hcplens.functions.columns import any_row, all_not_null
from hcplens.functions.dates import date_literal
from hcplens.functions.labels import is_opened, is_sent
from hcplens.models.linear import Models, fit_logistic, load_or_train
from hcplens.operators.joins import hot_keys, lookup_join, broadcast_or_skew_join
from hcplens.plans.email.events import MAIL_KEY
from hcplens.plans.email.mails import first_event_time
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.sources.schemas import EMAIL, ROSTER
from hcplens.sources.tables import read_tables
from hcplens.workspace import (
    materialise,
    materialise_as_table,
    new_run_dir,
    run_concurrently,
)

HOLDOUT_DAYS = 180

# Emails sent within this many days of the cutoff may still be opened, so training excludes them.
LABEL_DELAY_DAYS = 7

# Open history features, as feature prefix -> (grouping keys, pseudo-count). The pseudo-count is
# added to both the opened and ignored counts for smoothing.
OPEN_HISTORY_GROUPS = {
    "recipient": (["hcp_id"], 2),
    "campaign": (["campaign_id"], 10),
    "peers": (["campaign_id", "specialty"], 10),
}
FEATURES = (
    *(
        f"{group}_{outcome}"
        for group in OPEN_HISTORY_GROUPS
        for outcome in ("opened", "ignored")
    ),
    "hour_sine",
    "hour_cosine",
)


def build_email_examples(hcps: DataFrame, events: DataFrame) -> DataFrame:
    """Build one labelled example per sent email, using the open history before its send date."""
    send_event = F.when(
        is_sent() & all_not_null("event_date"), F.struct("event_date", "campaign_id")
    )
    sent = (
        events.filter(all_not_null(*MAIL_KEY) & (is_sent() | is_opened()))
        .groupBy(*MAIL_KEY)
        .agg(
            F.min(send_event)["event_date"].alias("sent_at"),
            F.min(send_event)["campaign_id"].alias("campaign_id"),
            any_row(is_opened()).alias("opened"),
            first_event_time(is_opened()).alias("opened_at"),
        )
        .filter(all_not_null("sent_at"))
        .withColumn("day", F.to_date("sent_at"))
    )
    specialties = hcps.select("hcp_id", "specialty")
    mails = materialise(
        lookup_join(sent, specialties, ["hcp_id"], "left", hot_keys(events, ["hcp_id"]))
    )
    return materialise(with_features(mails))


def with_features(mails: DataFrame) -> DataFrame:
    """Compute the `FEATURES` columns for ``mails``, which should already be materialised.

    The campaign and peer histories do not grow with the number of HCPs and are joined as a single
    lookup table, so ``mails`` is split only once, for hot recipient keys.
    """
    recipient_history, campaign_history, peer_history = run_concurrently(
        mails.sparkSession,
        *(
            partial(_compute_open_history, mails, name, *spec)
            for name, spec in OPEN_HISTORY_GROUPS.items()
        ),
    )
    audience_history = materialise_as_table(
        lookup_join(peer_history, campaign_history, ["campaign_id", "day"])
    )
    examples = broadcast_or_skew_join(
        mails, audience_history, ["campaign_id", "specialty", "day"]
    )
    join_keys = ["hcp_id", "day"]
    hour_angle = F.hour("sent_at") * (math.tau / 24)
    return (
        lookup_join(
            examples, recipient_history, join_keys, hot=hot_keys(mails, join_keys)
        )
        .withColumns({"hour_sine": F.sin(hour_angle), "hour_cosine": F.cos(hour_angle)})
        .select(*MAIL_KEY, "sent_at", "opened", "opened_at", *FEATURES)
    )


def _compute_open_history(
    mails: DataFrame, name: str, keys: Sequence[str], assumed: int
) -> DataFrame:
    """Compute log counts of emails opened and ignored before each send date, per ``keys``.

    ``assumed`` is the smoothing pseudo-count added to both counts.
    """
    # Clock skew can date an open before its send. Clamp it to the send date to avoid label leakage.
    open_day = F.when(
        all_not_null("opened_at"), F.greatest(F.to_date("opened_at"), "day")
    )
    prior_days = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sends, opens = (
        F.zeroifnull(F.sum(step).over(prior_days)) for step in ("sends", "opens")
    )
    return materialise_as_table(
        mails.select(*keys, F.col("day").alias("sends"), open_day.alias("opens"))
        .unpivot(keys, ["sends", "opens"], "step", "day")
        .filter(all_not_null("day"))
        .groupBy(*keys, "day")
        .agg(
            *(
                F.count_if(F.col("step") == step).alias(step)
                for step in ("sends", "opens")
            )
        )
        .withColumns(
            {
                f"{name}_opened": F.ln(opens + assumed),
                f"{name}_ignored": F.ln(sends - opens + assumed),
            }
        )
        .filter("sends > 0")
        .drop("sends", "opens")
    )


def train_open_model(examples: DataFrame, cutoff: date | None) -> Models:
    """Fit a logistic regression using only the sends and opens known before ``cutoff``."""
    end_date = date_literal(cutoff)
    mature_examples = examples.filter(
        F.col("sent_at") < F.date_sub(end_date, LABEL_DELAY_DAYS)
    )
    train_df = mature_examples.withColumn(
        "opened", all_not_null("opened_at") & (F.col("opened_at") < end_date)
    )
    return {"opened": fit_logistic(train_df, FEATURES, "opened")}


def predict_opens(
    examples: DataFrame, models: Models, cutoff: date | None
) -> DataFrame:
    """Return the open probability and outcome so far for emails sent on or after ``cutoff``."""
    probability = models["opened"].probability().alias("open_probability")
    holdout_df = examples.filter(F.col("sent_at") >= date_literal(cutoff))
    return holdout_df.select(*MAIL_KEY, "sent_at", probability, "opened")


def email_open_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the open probability of each email from the last 180 days, for recipient targeting."""
    roster, events = read_tables(spark, data_dir, ROSTER, EMAIL)
    latest_date = events.agg(F.to_date(F.max("event_date"))).first()[0]
    cutoff = latest_date - timedelta(HOLDOUT_DAYS) if latest_date else None
    examples = build_email_examples(build_canonical_roster(roster), events)
    output_dir = output_dir or new_run_dir(spark, "email_open_propensity")
    models = load_or_train(
        spark, lambda: train_open_model(examples, cutoff), output_dir, model_dir
    )
    return predict_opens(examples, models, cutoff)
