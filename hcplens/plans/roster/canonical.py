"""Deduplicate the roster from one row per registration to one record per HCP."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import any_row, all_not_null
from hcplens.functions.text import ascii_lower
from hcplens.sources.schemas import ROSTER
from hcplens.sources.sinks import write_parquet
from hcplens.sources.tables import read_table
from hcplens.workspace import new_run_dir

# Taken from a single registration so that a name is never paired with another row's address.
_DESCRIPTIVE_COLUMNS = ("hcp_name", "city", "state", "specialty")


def canonical_status() -> Column:
    """Normalize status to Active on a case-insensitive match, otherwise Terminated."""
    return F.when(ascii_lower("status") == "active", "Active").otherwise("Terminated")


def canonical_employment() -> Column:
    """Normalize employment type to Permanent on a case-insensitive match, otherwise Temporary."""
    return F.when(ascii_lower("employment_type") == "permanent", "Permanent").otherwise(
        "Temporary"
    )


def has_joined_by(as_of_date: Column) -> Column:
    """Return whether an HCP joined on or before ``as_of_date``; true for a null join date."""
    return F.isnull("join_date") | (F.col("join_date") <= as_of_date)


def build_canonical_roster(roster: DataFrame) -> DataFrame:
    """Deduplicate registrations into one record per non-null ``hcp_id``.

    An HCP is Active, or Permanent, if any registration is. The join date and descriptive columns
    come from the earliest registration. Ties are broken by the descriptive columns, so the result
    does not depend on row order.
    """
    sort_columns = ("join_date", *_DESCRIPTIVE_COLUMNS)
    nulls_last_key = F.struct(
        *(field for name in sort_columns for field in (F.isnull(name), name))
    )
    return (
        roster.filter(all_not_null("hcp_id"))
        .groupBy("hcp_id")
        .agg(
            F.min(nulls_last_key).alias("earliest"),
            # Permanent sorts before Temporary, and Active before Terminated.
            F.min(canonical_employment()).alias("employment_type"),
            F.min(canonical_status()).alias("status"),
            F.min("join_date").alias("join_date"),
        )
        .select(
            *(
                f"earliest.{name}" if name in _DESCRIPTIVE_COLUMNS else name
                for name in ROSTER.columns
            )
        )
    )


def active_hcps(roster: DataFrame) -> DataFrame:
    """Return the ID and earliest join date of each Active HCP."""
    return (
        roster.filter(all_not_null("hcp_id"))
        .groupBy("hcp_id")
        .agg(
            F.min("join_date").alias("join_date"),
            any_row(canonical_status() == "Active").alias("active"),
        )
        .filter("active")
        .drop("active")
    )


def roster_canonical(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one record per HCP and write rows with a null ID to ``<output_dir>/rejects``."""
    roster = read_table(spark, data_dir, ROSTER)
    output_dir = output_dir or new_run_dir(spark, "roster_canonical")
    write_parquet(roster.filter(F.isnull("hcp_id")), f"{output_dir}/rejects")
    return build_canonical_roster(roster)


def roster_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registrations with employment type and status in title case for display."""
    title_cased = {
        column: F.initcap(column) for column in ("employment_type", "status")
    }
    return read_table(spark, data_dir, ROSTER).withColumns(title_cased)


def active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Active HCPs, whom the field force may contact, with their join dates."""
    return active_hcps(read_table(spark, data_dir, ROSTER))
