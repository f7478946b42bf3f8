"""Bucketed scores on a scale from 0 to 100."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hcplens.functions.columns import count_true

SALES_BUCKETS = 5
SALES_SCORE_STEP = 20

# The score for attending 0, 1, 2, 3, and 4 or more expert events.
KOL_SCORES = (0, 40, 60, 80, 100)


def score_by_cuts(total_col: str, thresholds: Sequence[float | Column]) -> Column:
    """Return a base score of `SALES_SCORE_STEP`, plus one step for each threshold reached."""
    amount = F.col(total_col)
    return (
        count_true(amount >= threshold for threshold in thresholds) + 1
    ) * SALES_SCORE_STEP


def score_by_attendance(event_count_col: str) -> Column:
    """Return the KOL score for the number of expert events attended."""
    score_idx = F.least(event_count_col, F.lit(len(KOL_SCORES) - 1)).cast("int")
    return F.get(F.lit(list(KOL_SCORES)), score_idx)
