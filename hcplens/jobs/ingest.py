"""Ingest a feed's raw CSV files into a typed table.

Each run overwrites ``<output_dir>/typed/<table>.parquet`` and ``<output_dir>/rejects/<table>``.
Once all five feeds are ingested, ``typed`` can be used as the ``data_dir`` of any other job.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hcplens.sources.csv_feeds import (
    accepted_records,
    may_lack_id,
    parse_records,
    read_feed_lines,
    rejected_records,
)
from hcplens.sources.schemas import CALLS, EMAIL, KOL, ROSTER, SALES, Feed
from hcplens.sources.sinks import write_parquet
from hcplens.sources.tables import table_path
from hcplens.workspace import new_run_dir, run_concurrently


def ingest(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str | None
) -> DataFrame:
    """Write the feed's typed table and rejected records, and return the typed table.

    Corrupt records keep their parseable fields and are flagged as ``malformed``. Only records
    without an id are rejected.
    """
    output_dir = output_dir or new_run_dir(spark, f"ingest_{feed.label}")
    lines_df = read_feed_lines(spark, data_dir, [feed])[feed]
    accepted_df = accepted_records(parse_records(lines_df, feed), feed)
    rejected_df = rejected_records(parse_records(lines_df.filter(may_lack_id()), feed))
    typed_df, _ = run_concurrently(
        spark,
        partial(write_parquet, accepted_df, table_path(f"{output_dir}/typed", feed)),
        partial(write_parquet, rejected_df, f"{output_dir}/rejects/{feed.name}"),
    )
    return typed_df


def ingest_roster_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest roster CSV files, flagging malformed records and rejecting those without an id."""
    return ingest(spark, data_dir, ROSTER, output_dir)


def ingest_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest sales CSV files, flagging malformed records and rejecting those without an id."""
    return ingest(spark, data_dir, SALES, output_dir)


def ingest_email_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest email CSV files, flagging malformed records and rejecting those without an id."""
    return ingest(spark, data_dir, EMAIL, output_dir)


def ingest_calls_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest call CSV files, flagging malformed records and rejecting those without an id."""
    return ingest(spark, data_dir, CALLS, output_dir)


def ingest_kol_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest KOL event CSV files, flagging malformed records and rejecting those without an id."""
    return ingest(spark, data_dir, KOL, output_dir)
