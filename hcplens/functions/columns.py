"""Helpers for building predicates and aggregate expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true if there are none."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def all_not_null(*columns: str) -> Column:
    """Return true if all columns are non-null."""
    return all_of(map(F.isnotnull, columns))


def any_row(condition: Column) -> Column:
    """Return true if any row in the group matches ``condition``. Never null, unlike ``bool_or``."""
    return F.count_if(condition) > 0


def total(amount: str | Column, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``where``. Returns 0 instead of null."""
    if where is not None:
        amount = F.when(where, F.col(amount) if isinstance(amount, str) else amount)
    return F.zeroifnull(F.sum(amount))


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(column).alias(column) for column in columns]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]
