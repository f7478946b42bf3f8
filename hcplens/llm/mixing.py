"""Resample a corpus to match target token proportions per domain.

Documents are soft-assigned to domains using the posteriors from `hcplens.llm.domains`, so they can
be unlabelled or span several domains. A document's sampling rate therefore affects all of its
domains, and per-domain rates cannot be computed directly. Instead, per-document rates are fitted by
projected gradient descent on the squared error between expected and target token totals.

Each step runs one aggregation over the documents and returns one total per domain. The rates stay
distributed with the documents: each task replays the few steps taken since the last checkpoint.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hcplens.llm.documents import KEY, select_with_key, pack_row
from hcplens.llm.domains import (
    predict_domain_posteriors,
    train_domain_classifier,
    uniform,
)
from hcplens.llm.largest_sample import find_largest_blend
from hcplens.operators.joins import lookup_join
from hcplens.workspace import materialise_as_table

log = logging.getLogger(__name__)

# Convergence tolerances for target error and step size, as fractions of the token budget.
GAP_TOLERANCE = 1e-5
STEP_TOLERANCE = 1e-7
CHECKPOINT_INTERVAL = 12


@dataclass(frozen=True)
class Mixture:
    """Target data mixture: relative ``weights`` per domain and a total budget in ``tokens``.

    ``max_rate`` caps the expected number of copies of any document. Without a budget, the output
    matches the input size, or the largest size that meets the target proportions under that cap.
    """

    weights: Mapping[str, float]
    tokens: int | None = None
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        if min(self.weights.values(), default=-1) < 0 or self.max_rate <= 0:
            raise ValueError(
                "a mixture needs weights of 0 or more and a positive maximum rate"
            )


class DescentStep(NamedTuple):
    """One gradient descent step: the momentum coefficient and per-domain rate adjustments."""

    momentum: float
    pulls: Sequence[float]


def plan_mixture(
    docs: DataFrame, examples: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Build a sampling plan with one row per document.

    The plan has the document key, ``n_rows``, ``n_tokens``, ``posteriors`` (a map keyed by domain),
    ``rate`` and ``copies``. ``copies`` is the stochastically rounded rate, deterministic for a
    given document and ``seed``. ``examples`` is labelled training data with ``text`` and ``domain``
    columns. Rows with the same id and text share one result, and all count towards the totals.

    Texts without words get rate 0. Domains without examples are dropped and the remaining weights
    are renormalised; if no weight remains, all texts with words keep rate 1. Infeasible targets
    produce a least-squares fit and a logged warning.
    """
    classifier = train_domain_classifier(examples, mixture.weights)
    doc_posteriors = materialise_as_table(predict_domain_posteriors(docs, classifier))
    weights = [mixture.weights[domain] for domain in classifier.domains]
    domain_names = F.lit(classifier.domains).cast("array<string>")
    random_offset = uniform(*map(F.col, KEY), F.lit(seed))
    return fit_rates(
        doc_posteriors, weights, mixture.tokens, mixture.max_rate
    ).withColumns(
        {
            "posteriors": F.map_from_arrays(domain_names, "posteriors"),
            "copies": F.floor(F.col("rate") + random_offset).cast("int"),
        }
    )


def resample(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` from `plan_mixture`, keeping all columns."""
    copy_counts = plan.filter("copies > 0").select(*KEY, "copies")
    rows = lookup_join(select_with_key(docs, pack_row()), copy_counts, KEY)
    return rows.select(F.inline(F.array_repeat("row", F.col("copies"))))


def fit_rates(
    doc_posteriors: DataFrame,
    weights: Sequence[float],
    token_budget: int | None,
    max_rate: float,
) -> DataFrame:
    """Add a sampling ``rate`` in [0, ``max_rate``] to the output of `predict_domain_posteriors`.

    Each residual is weighted by the inverse of its domain's token count, and each rate by its
    document's token count. This scaling bounds the curvature by 1, so a step size of 1 is safe.
    Nesterov momentum speeds up convergence when domains overlap, and is reset if the loss rises.
    """
    base_rate = (F.col("n_tokens") > 0).cast("double")
    if not any(weights):
        return doc_posteriors.withColumn("rate", base_rate)
    available_tokens = _compute_domain_totals(doc_posteriors, base_rate, len(weights))
    shares = [weight / sum(weights) for weight in weights]
    initial_rate = None
    if token_budget is None:
        token_budget, initial_rate = _compute_default_size(
            doc_posteriors, available_tokens, shares, max_rate
        )
    targets = [token_budget * share for share in shares]

    def compute_adjustments(totals: Sequence[float]) -> list[float]:
        return [
            (target - total) / max(n, 1.0)
            for target, total, n in zip(targets, totals, available_tokens)
        ]

    def compute_loss(totals: Sequence[float]) -> float:
        return sum(
            (target - total) * adj
            for target, total, adj in zip(targets, totals, compute_adjustments(totals))
        )

    if initial_rate is None:
        initial_rate = (
            min(token_budget / max(sum(available_tokens), 1.0), max_rate) * base_rate
        )
    checkpoint = doc_posteriors.withColumn(
        "rates", _pack_rates(initial_rate, initial_rate)
    )
    totals = prev_totals = _compute_domain_totals(
        doc_posteriors, initial_rate, len(shares)
    )
    steps, steps_since_restart = [], 0
    while _max_abs_difference(totals, targets) > GAP_TOLERANCE * token_budget:
        if len(steps) == CHECKPOINT_INTERVAL:
            checkpoint = materialise_as_table(
                checkpoint.withColumn("rates", _replay_steps(steps, max_rate))
            )
            steps = []
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = [
            curr + momentum * (curr - prev) for curr, prev in zip(totals, prev_totals)
        ]
        steps.append(DescentStep(momentum, compute_adjustments(lookahead)))
        prev_totals, totals = totals, _compute_domain_totals(
            checkpoint, _replay_steps(steps, max_rate).now, len(shares)
        )
        has_changed = (
            _max_abs_difference(totals, prev_totals) > STEP_TOLERANCE * token_budget
        )
        if not has_changed and not momentum:
            log.warning(
                "the token targets %s cannot be met; the closest are %s",
                targets,
                totals,
            )
            break
        steps_since_restart = (
            steps_since_restart + 1
            if has_changed and compute_loss(totals) < compute_loss(prev_totals)
            else 0
        )
    return checkpoint.withColumn("rate", _replay_steps(steps, max_rate).now).drop(
        "rates"
    )


def _compute_default_size(
    doc_posteriors: DataFrame,
    available_tokens: Sequence[float],
    shares: Sequence[float],
    max_rate: float,
) -> tuple[float, Column | None]:
    """Return the default token budget and, if it is the feasible maximum, the rates that reach it.

    Gradient descent would converge to that maximum very slowly from uniform rates. If the target
    shares are infeasible at every size, the scarcest domain's token count limits the budget.
    """

    def build_selection_rate(prices: list[float]) -> Column:
        score = sum(F.col("posteriors")[d] * price for d, price in enumerate(prices))
        return F.when((score > 0) & (F.col("n_tokens") > 0), float(max_rate)).otherwise(
            0.0
        )

    def compute_selection_totals(prices: list[float]) -> list[float]:
        return _compute_domain_totals(
            doc_posteriors, build_selection_rate(prices), len(shares)
        )

    domain_limit = min(
        max_rate * n / share for n, share in zip(available_tokens, shares) if share
    )
    max_tokens = min(sum(available_tokens), domain_limit)
    if not max_tokens:
        return max_tokens, None
    blend = find_largest_blend(
        compute_selection_totals, shares, max_tokens, GAP_TOLERANCE
    )
    if not 0 < blend.tokens <= (1 + GAP_TOLERANCE) * max_tokens:
        return max_tokens, None
    rate = sum(weight * build_selection_rate(prices) for weight, prices in blend.parts)
    return blend.tokens, F.least(rate, F.lit(float(max_rate)))


def _pack_rates(current: Column, previous: Column) -> Column:
    return F.struct(current.alias("now"), previous.alias("before"))


def _replay_steps(steps: Sequence[DescentStep], max_rate: float) -> Column:
    """Apply ``steps`` to each document's checkpointed ``rates``."""

    def apply_step(rates: Column, step: Column) -> Column:
        deltas = F.zip_with(
            "posteriors", step.pulls, lambda posterior, adj: posterior * adj
        )
        lookahead = rates.now + step.momentum * (rates.now - rates.before)
        updated_rate = F.aggregate(deltas, lookahead, lambda acc, x: acc + x)
        upper_bound = F.when(F.col("n_tokens") > 0, float(max_rate)).otherwise(0.0)
        return _pack_rates(
            F.least(F.greatest(updated_rate, F.lit(0.0)), upper_bound), rates.now
        )

    literals = [
        F.struct(
            F.lit(step.momentum).alias("momentum"), F.lit(step.pulls).alias("pulls")
        )
        for step in steps
    ]
    return (
        F.aggregate(F.array(*literals), F.col("rates"), apply_step)
        if steps
        else F.col("rates")
    )


def _compute_domain_totals(
    doc_posteriors: DataFrame, rate: Column, n_domains: int
) -> list[float]:
    """Return the expected token count per domain when documents are sampled at ``rate``."""
    expected_tokens = doc_posteriors.withColumn(
        "drawn", rate * F.col("n_rows") * F.col("n_tokens")
    )
    totals = (
        F.zeroifnull(F.sum(F.col("drawn") * F.col("posteriors")[d]))
        for d in range(n_domains)
    )
    return list(expected_tokens.agg(*totals).first())


def _max_abs_difference(left: Sequence[float], right: Sequence[float]) -> float:
    return max(abs(a - b) for a, b in zip(left, right))
