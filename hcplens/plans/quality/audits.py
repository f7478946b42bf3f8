"""Data quality audits for input rows and files that would silently distort results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import any_of, any_row, all_not_null
from hcplens.functions.labels import is_planned_call, is_actual_call
from hcplens.functions.text import ascii_lower, normalize_id, concat_true_names
from hcplens.operators.joins import union_by_name
from hcplens.sources.csv_feeds import is_header, is_record, parse_lines, read_feed_lines
from hcplens.sources.schemas import CALLS, FEEDS, ROSTER, Feed
from hcplens.sources.tables import Market, read_market, read_table

BYTE_ORDER_MARK = "\ufeff"


def match_to_roster(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``on_roster`` and ``likely_hcp_id``, the roster id matching up to case and padding.

    ``df`` should be pre-aggregated to a few rows per id.
    """
    normalized_id = normalize_id("hcp_id").alias("folded_id")
    roster_ids = roster.select("hcp_id").distinct()
    id_lookup = roster_ids.groupBy(normalized_id).agg(
        F.min("hcp_id").alias("likely_hcp_id")
    )
    return (
        df.join(roster_ids.withColumn("on_roster", F.lit(True)), "hcp_id", "left")
        .withColumns(
            {"on_roster": all_not_null("on_roster"), "folded_id": normalized_id}
        )
        .join(id_lookup, "folded_id", "left")
        .drop("folded_id")
    )


def find_orphan_ids(market: Market) -> DataFrame:
    """Count rows per activity feed for each id missing from the roster, and suggest a match."""
    id_counts = union_by_name(
        df.groupBy("hcp_id").count().withColumn("table_name", F.lit(feed.name))
        for feed, df in market.by_feed().items()
        if feed is not ROSTER
    )
    return (
        match_to_roster(id_counts, market.roster)
        .filter("NOT on_roster")
        .select(
            "table_name", "hcp_id", F.col("count").alias("row_count"), "likely_hcp_id"
        )
    )


def call_quality_checks() -> dict[str, Column]:
    """Map each check name to a predicate that is true for call records that fail it."""
    is_planned = is_planned_call()
    is_actual = is_actual_call()
    expected_quarter = F.concat(
        F.year("call_date"), F.lit("-Q"), F.quarter("call_date")
    )
    return {
        "missing_id": F.isnull("hcp_id"),
        "missing_date": F.isnull("call_date"),
        "unknown_type": F.isnull("record_type") | ~(is_planned | is_actual),
        "missing_measure": (is_planned & F.isnull("planned_calls"))
        | (is_actual & F.isnull("actual_calls")),
        "stray_measure": (is_planned & all_not_null("actual_calls"))
        | (is_actual & all_not_null("planned_calls")),
        "negative_measure": F.least("planned_calls", "actual_calls") < 0,
        "missing_quarter": F.isnull("call_quarter"),
        "quarter_mismatch": F.col("call_quarter") != expected_quarter,
    }


def find_invalid_calls(calls: DataFrame) -> DataFrame:
    """Return call records that fail `call_quality_checks`, listing the failures in ``problems``."""
    checks = call_quality_checks()
    return calls.filter(any_of(checks.values())).withColumn(
        "problems", concat_true_names(checks)
    )


def audit_files(lines: DataFrame, feed: Feed) -> DataFrame:
    """Validate the header and count blank lines and malformed records for each file of a feed."""
    expected_header = ",".join(feed.columns)
    matches_header = ascii_lower("line_text").isin(
        expected_header, BYTE_ORDER_MARK + expected_header
    )
    is_data_row = F.col("is_record")
    return (
        parse_lines(lines, feed)
        .withColumn("is_record", is_record())
        .groupBy("feed", "file_name")
        .agg(
            any_row(is_header() & matches_header).alias("header_ok"),
            F.count_if(~(is_header() | is_data_row)).alias("blank_lines"),
            F.count_if(is_data_row).alias("records"),
            F.count_if(is_data_row & F.col("ragged")).alias("ragged_records"),
            F.count_if(is_data_row & F.col("unreadable")).alias("unreadable_records"),
            F.count_if(is_data_row & F.isnull("hcp_id")).alias("missing_id_records"),
        )
    )


def orphan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity excluded from scoring because its id is null, mistyped or unregistered."""
    return find_orphan_ids(read_market(spark, data_dir))


def call_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid call records and their failed checks, for correction in the field system."""
    return find_invalid_calls(read_table(spark, data_dir, CALLS))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CSV file. Columns are mapped by position, so header changes must be detected."""
    lines = read_feed_lines(spark, data_dir, FEEDS)
    return union_by_name(audit_files(lines[feed], feed) for feed in FEEDS)
