"""Find the largest sample with target domain shares by linear programming with column generation.

The pricing step assigns a price to each domain's tokens and selects every document with positive
value. No sample has a higher value than this selection, which gives an upper bound on the size.
The best convex combination of the selections so far gives a lower bound and the next prices
(Dantzig and Wolfe, "Decomposition Principle for Linear Programs", 1960). Only the per-domain
totals of each selection are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

ROUNDING_TOLERANCE = 1e-9


class Blend(NamedTuple):
    """A sample of size ``tokens``, with one (weight, prices) pair per selection in ``parts``."""

    tokens: float
    parts: list[tuple[float, list[float]]]


def find_largest_blend(
    get_selection_totals: Callable[[list[float]], Sequence[float]],
    shares: Sequence[float],
    max_tokens: float,
    tolerance: float,
) -> Blend:
    """Return the largest sample with the target ``shares``, or the first to reach ``max_tokens``.

    ``get_selection_totals`` returns the per-domain totals of the selection at the given prices.
    Size and shares are accurate to within ``tolerance``, relative to the size. Domains with share 0
    are unconstrained. If the shares are infeasible, the result has zero tokens.
    """
    shares = np.array(shares)
    is_constrained = shares > 0
    # There is one constraint per domain, plus one that makes the weights sum to 1. The columns are
    # a slack per constraint (the initial basis), a surplus per domain, the size, and the selections.
    identity = np.eye(len(shares) + 1)
    penalties = [-1 / tolerance] * len(shares)
    columns = [*identity, *-identity[:-1], np.append(-shares, 0)]
    objective = [*penalties, 0.0, *penalties, 1.0]
    basis, size_column, prices_by_column = (
        list(range(len(identity))),
        len(columns) - 1,
        {},
    )
    prices = is_constrained.astype(float)
    upper_bound = 1.0
    while True:
        totals = (
            is_constrained
            * np.array(get_selection_totals(prices.tolist()))
            / max_tokens
        )
        upper_bound = min(upper_bound, prices @ totals / (prices @ shares))
        prices_by_column[len(columns)] = prices.tolist()
        # Rescale because a selection can be many orders of magnitude larger than the sample.
        columns.append(np.append(totals, 1) / max(totals.max(), 1))
        objective.append(0.0)
        previous_basis = basis
        basis, basic_values, duals = _solve_simplex(
            np.array(columns).T, np.array(objective), basis
        )
        if duals[-1] >= (1 - tolerance) * upper_bound or (
            basis == previous_basis and len(prices_by_column) > 1
        ):
            break
        prices = is_constrained * -duals[:-1]
    solution = {
        col: value
        for col, value in zip(basis, basic_values)
        if value > ROUNDING_TOLERANCE
    }
    parts = [
        (float(solution[col] * columns[col][-1]), prices_by_column[col])
        for col in solution
        if col in prices_by_column
    ]
    return Blend(float(max_tokens * solution.get(size_column, 0)), parts)


def _solve_simplex(
    constraints: np.ndarray, objective: np.ndarray, basis: Sequence[int]
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Maximize ``objective`` and return the optimal basis, its variable values and the duals.

    The right-hand side is 1 for the last constraint and 0 for the others. Ties go to the lowest
    column index to prevent cycling (Bland's rule).
    """
    basis = list(basis)
    while True:
        basis_inverse = np.linalg.inv(constraints[:, basis])
        basic_values, duals = (
            basis_inverse[:, -1].clip(0),
            objective[basis] @ basis_inverse,
        )
        reduced_costs = objective - duals @ constraints
        reduced_costs[basis] = 0
        tolerance = ROUNDING_TOLERANCE * max(1.0, 1e-3 * np.abs(duals).max())
        if reduced_costs.max() <= tolerance:
            return basis, basic_values, duals
        entering = int(np.argmax(reduced_costs > tolerance))
        pivot_column = basis_inverse @ constraints[:, entering]
        candidate_rows = np.flatnonzero(pivot_column > ROUNDING_TOLERANCE)
        leaving = min(
            candidate_rows,
            key=lambda row: (
                round(basic_values[row] / pivot_column[row], 14),
                basis[row],
            ),
        )
        basis[leaving] = entering
