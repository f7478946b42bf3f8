"""Date bounds for a run, derived from the input data.

The bounds are collected as a single row and embedded in query plans as literals, which enables
predicate pushdown of date filters to prune partitions and row groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.dates import date_literal
from hcplens.operators.joins import union_by_name
from hcplens.sources.schemas import KOL, SALES
from hcplens.sources.tables import read_table, read_tables

# Lookback lengths: ACTIVITY_MONTHS for sales, email and KOL events; CALL_MONTHS for calls.
ACTIVITY_MONTHS = 24
CALL_MONTHS = 12


@dataclass(frozen=True)
class Lookback:
    """Lookback windows relative to ``ref_date``.

    Open windows have no upper bound, which suits runs on current data because email and call data
    arrive earlier than sales. Closed windows end on ``ref_date`` inclusive, for historical runs.
    """

    ref_date: date
    closed: bool = False

    @classmethod
    def of(cls, sales: DataFrame, kol: DataFrame) -> Lookback:
        """Create an open lookback as of the latest sales week or KOL event."""
        return cls(compute_date_bounds(sales, kol).select("ref_date").first().ref_date)

    def start(self, months: int) -> Column:
        """Return the window start date, ``months`` calendar months before ``ref_date``."""
        return F.add_months(date_literal(self.ref_date), -months)

    def covers(self, column: str, months: int) -> Column:
        """Return whether a date or timestamp column is within the ``months``-month window."""
        on_or_after_start = F.col(column) >= self.start(months)
        return (
            on_or_after_start & self.has_reached(column)
            if self.closed
            else on_or_after_start
        )

    def has_reached(self, column: str) -> Column:
        """Return whether a date or timestamp column is within the upper bound, if there is one."""
        if not self.closed:
            return F.lit(True)
        return F.col(column) < F.date_add(date_literal(self.ref_date), 1)


@dataclass(frozen=True)
class SalesCalendar:
    """Weekly calendar from the first sales date through the last; empty if there are no dates."""

    min_week: date | None
    max_week: date | None

    @classmethod
    def of(cls, sales: DataFrame) -> SalesCalendar:
        """Create a calendar spanning the date range of ``sales``."""
        return cls(*get_sales_date_range(sales).first())

    @property
    def weeks(self) -> int:
        """The number of weeks."""
        return (self.max_week - self.min_week).days // 7 + 1 if self.min_week else 0

    @property
    def last_day(self) -> date | None:
        """The last day of the final week, capped at ``date.max``; None for an empty calendar."""
        if not self.min_week:
            return None
        end_ordinal = self.min_week.toordinal() + 7 * self.weeks - 1
        return date.fromordinal(min(end_ordinal, date.max.toordinal()))

    @property
    def first(self) -> Column:
        """The first sales date as a literal column."""
        return date_literal(self.min_week)

    @property
    def last(self) -> Column:
        """The last sales date as a literal column; not necessarily aligned to a week start."""
        return date_literal(self.max_week)

    def has(self, date_column: str) -> Column:
        """Return whether ``date_column`` is aligned to the calendar's week starts."""
        return F.datediff(date_column, self.first) % 7 == 0

    def week_no(self, date_column: str | Column) -> Column:
        """Return the zero-based index of the week containing ``date_column``."""
        return F.floor(F.datediff(date_column, self.first) / 7).cast("int")

    def week_start(self, week_no: Column) -> Column:
        """Return the start date of the week with zero-based index ``week_no``."""
        return F.date_add(self.first, week_no * 7)


def get_sales_date_range(sales: DataFrame) -> DataFrame:
    """Return a single row with the earliest and latest sales dates."""
    return sales.agg(
        F.min("week_start").alias("min_week"), F.max("week_start").alias("max_week")
    )


def compute_date_bounds(sales: DataFrame, kol: DataFrame) -> DataFrame:
    """Return a single row with the as-of date (``ref_date``), window starts and calendar range.

    The as-of date is the latest sales week or KOL event date, or today if there are no sales dates.
    """
    min_week = F.min("week_start")
    max_week = F.max("week_start")
    max_kol_date = F.max("event_date")
    ref_date = F.nvl2(max_week, F.greatest(max_week, max_kol_date), F.current_date())
    n_weeks = F.floor(F.datediff(max_week, min_week) / 7) + 1
    return union_by_name([sales.select("week_start"), kol.select("event_date")]).agg(
        min_week.alias("min_week"),
        max_week.alias("max_week"),
        max_kol_date.alias("max_kol_date"),
        ref_date.alias("ref_date"),
        F.add_months(ref_date, -ACTIVITY_MONTHS).alias("start_24m"),
        F.add_months(ref_date, -CALL_MONTHS).alias("start_12m"),
        F.zeroifnull(n_weeks).cast("int").alias("calendar_weeks"),
    )


def as_of_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the as-of date, window starts and calendar range that a run on this data would use."""
    return compute_date_bounds(*read_tables(spark, data_dir, SALES, KOL))


def sales_week_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest sales dates as a data freshness check."""
    return get_sales_date_range(read_table(spark, data_dir, SALES))


def calendar_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sales calendar week, as a date dimension for reports."""
    epoch_days = F.sequence(F.unix_date("min_week"), F.unix_date("max_week"), F.lit(7))
    return (
        get_sales_date_range(read_table(spark, data_dir, SALES))
        .select(F.explode(epoch_days).alias("day"))
        .select(F.date_from_unix_date("day").alias("week_start"))
    )
