"""Backfill quarter-end persona snapshots into a table partitioned by ``as_of_date``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hcplens.plans.persona.history import (
    HISTORY_COLUMNS,
    score_snapshots,
    get_snapshot_dates,
)
from hcplens.sources.files import HadoopFileSystem
from hcplens.sources.tables import Market, read_market
from hcplens.workspace import new_run_dir

HISTORY_SCHEMA = (
    "hcp_id string, sales_score int, email_engagement_score double, call_attainment_score double,"
    " kol_score int, tenure_days int, persona string, as_of_date date"
)


def backfill_history(
    market: Market, path: str, redo: Sequence[date] = ()
) -> list[date]:
    """Write missing snapshots and those in ``redo`` to ``path``, and return the dates written.

    Other partitions are untouched. A partition is complete once it has a ``_COMPLETE`` marker.
    Overwriting the partition removes the marker, so the next run recovers from an interrupted one.
    """
    fs = HadoopFileSystem(market.roster.sparkSession)
    markers = fs.find(path, "as_of_date=*/_COMPLETE")
    completed = {marker.split("/")[-2] for marker in markers}
    missing = [
        day
        for day in get_snapshot_dates(market)
        if f"as_of_date={day}" not in completed
    ]
    dates_to_write = sorted({*missing, *redo})
    if dates_to_write or not fs.exists(path):
        (
            score_snapshots(market, dates_to_write)
            .hint("rebalance", "as_of_date")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(path, mode="overwrite", partitionBy="as_of_date")
        )
    for day in dates_to_write:
        fs.touch(f"{path}/as_of_date={day}/_COMPLETE")
    return dates_to_write


def persona_quarterly_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: Sequence[date] = (),
) -> DataFrame:
    """Backfill ``<output_dir>/history`` and return each HCP's quarter-end scores and personas."""
    path = f"{output_dir or new_run_dir(spark, 'persona_history')}/history"
    backfill_history(read_market(spark, data_dir), path, redo)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)
