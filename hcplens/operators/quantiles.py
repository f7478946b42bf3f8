"""Compute exact quantiles without collecting all values in a single task.

Spark's exact percentile functions hold every distinct value in a single task. This module uses a
histogram to find the bin containing each target rank, then builds a finer histogram over only
those bins. Each pass narrows a range about 1000x, so billions of values take three or four passes,
and only per-bin statistics are shuffled or collected. Per-group quantiles use cumulative counts
instead and are returned as a DataFrame.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hcplens.operators.ordering import with_running_totals

BINS_PER_RANGE = 1024

# The first pass uses log-scale bins, so the value range need not be known in advance. At this
# resolution all doubles fit in under 100,000 bins, and monetary amounts in about 1,000.
_BINS_PER_LOG_UNIT = 64


class _Bin(NamedTuple):
    low: float
    high: float
    size: int


class _QuantileSearch(NamedTuple):
    """Search state for one quantile: its current ``bin`` and 1-based ``position`` in that bin."""

    bin: _Bin
    position: int

    @property
    def answer(self) -> float | None:
        """The quantile value if the bin's bounds determine it, otherwise None."""
        if self.position == 1 or self.bin.low == self.bin.high:
            return self.bin.low
        return self.bin.high if self.position == self.bin.size else None


def exact_quantiles(df: DataFrame, column: str, num_buckets: int) -> list[float]:
    """Return the quantiles that split ``column`` into ``num_buckets`` equal-frequency buckets.

    For N values, quantile k is the value at ascending rank ceil(k * N / num_buckets). Nulls and NaN
    are ignored, and the result is empty if there are no values. ``df`` is scanned several times, so
    it should be materialised.
    """
    values = df.select(F.col(column).cast("double").alias("value")).dropna()
    log_bin = F.floor(F.signum("value") * F.log1p(F.abs("value")) * _BINS_PER_LOG_UNIT)
    bins = _compute_histograms(values, [], log_bin).get(())
    if not bins:
        return []
    count = sum(bin_.size for bin_ in bins)
    searches = [
        _locate(bins, (k * count + num_buckets - 1) // num_buckets)
        for k in range(1, num_buckets)
    ]
    while any(search.answer is None for search in searches):
        searches = _refine_searches(values, searches)
    return [search.answer for search in searches]


def exact_quantiles_by_group(
    df: DataFrame, group_key: str, column: str, num_buckets: int
) -> DataFrame:
    """Return one row per non-empty group, with its `exact_quantiles` in the ``cuts`` array."""
    value_counts = df.dropna(subset=[column]).groupBy(group_key, column).count()
    ranked = with_running_totals(
        value_counts, {"reached": F.col("count")}, [column], within=[group_key]
    )
    quantiles = (
        F.min(
            F.when(
                F.col("reached") * num_buckets >= F.col("reached_overall") * k,
                F.col(column),
            )
        )
        for k in range(1, num_buckets)
    )
    return ranked.groupBy(group_key).agg(F.array(*quantiles).alias("cuts"))


def _refine_searches(
    values: DataFrame, searches: list[_QuantileSearch]
) -> list[_QuantileSearch]:
    """Run one more histogram pass to narrow the bins of unresolved searches."""
    ranges = [
        F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"))
        for low, high, _ in {search.bin for search in searches if search.answer is None}
    ]
    in_range = values.select("*", F.inline(F.array(*ranges))).filter(
        "value BETWEEN low AND high"
    )
    sub_bins = _compute_histograms(
        in_range, ["low"], F.width_bucket("value", "low", "high", BINS_PER_RANGE)
    )
    return [
        (
            _locate(sub_bins[(search.bin.low,)], search.position)
            if search.answer is None
            else search
        )
        for search in searches
    ]


def _compute_histograms(
    values: DataFrame, keys: list[str], bin_id: Column
) -> dict[tuple, list[_Bin]]:
    """Return the histogram bins for each combination of ``keys``, in ascending order."""
    bin_stats = values.groupBy(*keys, bin_id).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    histograms = defaultdict(list)
    for *key, _, low, high, size in bin_stats.collect():
        histograms[tuple(key)].append(_Bin(low, high, size))
    return {key: sorted(bins) for key, bins in histograms.items()}


def _locate(bins: list[_Bin], position: int) -> _QuantileSearch:
    for candidate in bins:
        if position <= candidate.size:
            return _QuantileSearch(candidate, position)
        position -= candidate.size
    raise RuntimeError("the values changed between two passes; materialise them first")
