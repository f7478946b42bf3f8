"""Helpers for sequential quarter numbers and date literals."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter_number(date_col: str | Column) -> Column:
    """Return the quarter of ``date_col``, numbered so that consecutive quarters differ by one."""
    return F.year(date_col) * 4 + F.quarter(date_col) - 1


def date_to_quarter_number(day: date) -> int:
    """Return the `quarter_number` of a Python date."""
    return day.year * 4 + (day.month - 1) // 3


def quarter_start(quarter: Column) -> Column:
    """Return the first day of the quarter with the given `quarter_number`."""
    return F.make_date(
        F.floor(quarter / 4).cast("int"), F.pmod(quarter, 4) * 3 + 1, F.lit(1)
    )


def get_quarter_ends(start_date: date, end_date: date) -> list[date]:
    """Return the calendar quarter-end dates from ``start_date`` to ``end_date``, inclusive."""
    quarters = range(
        date_to_quarter_number(start_date), date_to_quarter_number(end_date) + 1
    )
    end_months = ((quarter // 4, quarter % 4 * 3 + 3) for quarter in quarters)
    quarter_ends = (
        date(year, month, monthrange(year, month)[1]) for year, month in end_months
    )
    return [quarter_end for quarter_end in quarter_ends if quarter_end <= end_date]


def expand_with_offset(dates: Collection[date], offset: int) -> set[date]:
    """Return ``dates`` plus each date shifted by ``offset`` days, skipping out-of-range results."""
    ordinals = (day.toordinal() + offset for day in dates)
    return {
        *dates,
        *(date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()),
    }


def date_literal(day: date | None) -> Column:
    """Return a date literal. None becomes a typed null, so comparisons with it are never true."""
    return F.lit(day.isoformat() if day else None).cast("date")


def is_in_dates(date_col: str, dates: Collection[date | None]) -> Column:
    """Return true if ``date_col`` is in ``dates``. A None entry matches null dates.

    The filter supports predicate pushdown to Parquet scans.
    """
    literals = ", ".join(f"DATE'{day}'" for day in sorted(filter(None, dates)))
    predicate = F.expr(f"{date_col} IN ({literals})") if literals else F.lit(False)
    return predicate | F.isnull(date_col) if None in dates else predicate
