"""Detect conflicting attribute values across an HCP's registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null
from hcplens.functions.text import ascii_lower
from hcplens.sources.schemas import ROSTER
from hcplens.sources.tables import read_table


def find_conflicting_attributes(roster: DataFrame) -> DataFrame:
    """Return each HCP attribute that has multiple distinct non-null values, with its min and max.

    Status and employment type are compared case-insensitively, as in the canonical roster.
    """
    normalized = roster.withColumns(
        {
            "employment_type": ascii_lower("employment_type"),
            "status": ascii_lower("status"),
            "join_date": F.col("join_date").cast("string"),
        }
    )
    return (
        normalized.unpivot("hcp_id", None, "attribute", "value")
        .filter(all_not_null("hcp_id", "value"))
        .groupBy("hcp_id", "attribute")
        .agg(
            F.count_distinct("value").alias("distinct_values"),
            F.min("value").alias("lowest_value"),
            F.max("value").alias("highest_value"),
        )
        .filter("distinct_values > 1")
    )


def roster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conflicts hidden by roster deduplication for data stewards to review."""
    return find_conflicting_attributes(read_table(spark, data_dir, ROSTER))
