"""String helpers for matching and reporting. Case folding only affects ASCII characters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_PUNCTUATION = " .,-"


def ascii_lower(text: str | Column) -> Column:
    """Lowercase A to Z only. Unlike ``lower``, this does not depend on Unicode case tables."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_id(hcp_id: str | Column) -> Column:
    """Normalize an id for matching: trim spaces and lowercase ASCII letters."""
    return ascii_lower(F.trim(hcp_id))


def normalize_name(name: str | Column) -> Column:
    """Normalize a person's name: lowercase ASCII and remove spaces, dots, commas and hyphens."""
    return F.translate(name, ascii_uppercase + NAME_PUNCTUATION, ascii_lowercase)


def canonicalize_label(column: str, labels: Sequence[str]) -> Column:
    """Map values to ``labels``, ignoring case and padding. Unmatched values are left unchanged."""
    normalized = ascii_lower(F.trim(column))
    matches = (F.when(normalized == label.lower(), label) for label in labels)
    return F.coalesce(
        F.when(F.col(column).isin(*labels), F.col(column)), *matches, column
    )


def concat_true_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions as a comma-separated string, preserving order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
