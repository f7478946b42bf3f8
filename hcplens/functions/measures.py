"""Monetary aggregates and ratios that guard against division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hcplens.functions.columns import total

# A single value this large could overflow the sums of products used in model fitting.
_MAX_FEATURE_MAGNITUDE = 1e50


def round_to_cents(amount: str | Column) -> Column:
    """Round an amount to cents, which also removes floating-point noise from summing doubles."""
    return F.round(amount, 2)


def to_decimal_amount(amount: str) -> Column:
    """Cast an amount to decimal so that running totals compare exactly at thresholds."""
    return F.col(amount).try_cast("decimal(24, 2)")


def sum_money(amount: str | Column, where: Column | None = None) -> Column:
    """Sum an amount and round to cents. Returns 0 if there are no non-null values."""
    return round_to_cents(total(amount, where))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient of ``dividend`` and ``divisor`` without casting to double."""
    return F.call_function("div", dividend, divisor)


def sanitize_amount(amount: Column) -> Column:
    """Replace null, NaN, infinite and extreme values with 0 for use as a model feature."""
    return F.when(F.abs(amount) < _MAX_FEATURE_MAGNITUDE, amount).otherwise(0)


def log_scale(amount: str | Column) -> Column:
    """Return ``log1p(amount)``, treating null, negative, NaN and infinite values as 0."""
    clipped = F.greatest(amount, F.lit(0))
    return F.when(clipped < math.inf, F.log1p(clipped)).otherwise(0.0)


def attainment(actual_col: str, target_col: str, full: float = 100.0) -> Column:
    """Return the ratio of actual to target, scaled so that meeting the target scores ``full``.

    The ratio is not capped. If the target is zero, any positive actual scores ``full``.
    Multiplying before dividing ensures that 11 of 20 is exactly 55 and matches a threshold of 55.
    """
    actual = F.col(actual_col)
    target = F.col(target_col)
    return (
        F.when(target != 0, actual * full / target)
        .when(actual > 0, full)
        .otherwise(0.0)
    )


def brand_share(brand_col: str, competitor_col: str) -> Column:
    """Return the brand's market share, or null if the market total is not positive."""
    brand_sales = F.col(brand_col)
    market_sales = brand_sales + F.col(competitor_col)
    return F.when(market_sales > 0, brand_sales / market_sales)
