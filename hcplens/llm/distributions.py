"""Tail probabilities and confidence bounds as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hcplens.llm.documents import let

# Normal tail approximation from Abramowitz and Stegun, formula 26.2.17 (error below 7.5e-8).
NORMAL_SCALE = 0.2316419
NORMAL_COEFFICIENTS = (
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)
LARGEST_FACTORIAL = 20
BISECTION_ITERATIONS = 40


def normal_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""

    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + NORMAL_SCALE * F.abs(z))
        series = sum(
            c * F.pow(t, power) for power, c in enumerate(NORMAL_COEFFICIENTS, 1)
        )
        upper_tail = series * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return F.when(z >= 0, upper_tail).otherwise(1 - upper_tail)

    return let(z, approximate_tail)


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail at ``statistic`` (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * dof)
    return normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def binomial_upper_bound(events: Column, trials: Column, alpha: float) -> Column:
    """Return the exact (Clopper-Pearson) upper confidence bound on an event rate.

    The bound is the rate at which observing at most ``events`` in ``trials`` has probability
    ``alpha``, which must be below 0.5. It is 1 if every trial was an event or there are no trials.
    """
    events, trials = events.cast("long"), trials.cast("long")

    def make_interval(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    def bisect(bounds: Column, _: Column) -> Column:
        midpoint = (bounds.low + bounds.high) / 2
        is_below_bound = _binomial_lower_tail(events, trials, midpoint) > alpha
        return F.when(is_below_bound, make_interval(midpoint, bounds.high)).otherwise(
            make_interval(bounds.low, midpoint)
        )

    steps = F.sequence(F.lit(1), F.lit(BISECTION_ITERATIONS))
    final_bounds = F.aggregate(
        steps, make_interval(events / trials, F.lit(1.0)), bisect
    )
    return F.when(events < trials, final_bounds.high).otherwise(1.0)


def _binomial_lower_tail(events: Column, trials: Column, rate: Column) -> Column:
    """Return the binomial CDF at ``events``, which must not exceed the expected count."""
    log_last_term = (
        _log_factorial(trials)
        - _log_factorial(events)
        - _log_factorial(trials - events)
        + events * F.log(rate)
        + (trials - events) * F.log1p(-rate)
    )
    # Terms more than 20 standard deviations below the last are negligible in double precision.
    min_count = F.greatest(events - F.ceil(10 * F.sqrt(trials)), F.lit(0))
    sum_over_last_term = F.aggregate(
        F.sequence(min_count, events),
        F.lit(0.0),
        lambda acc, count: 1 + acc * count * (1 - rate) / ((trials - count + 1) * rate),
    )
    return F.exp(log_last_term) * sum_over_last_term


def _log_factorial(count: Column) -> Column:
    n = count.cast("double")
    stirling = n * F.log(n) - n + F.log(2 * math.pi * n) / 2
    corrections = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    return F.when(count <= LARGEST_FACTORIAL, F.log(F.factorial(count))).otherwise(
        stirling + corrections
    )
