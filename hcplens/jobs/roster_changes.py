"""Apply roster updates to maintain the current roster and its SCD Type 2 history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null
from hcplens.functions.labels import is_delete
from hcplens.operators.ordering import latest_per_key, with_running_totals
from hcplens.plans.roster.canonical import (
    canonical_employment,
    build_canonical_roster,
    canonical_status,
)
from hcplens.sources.schemas import ROSTER, ROSTER_UPDATES
from hcplens.sources.sinks import write_parquet
from hcplens.sources.stored import AppendTable, KeyedTable
from hcplens.sources.tables import read_table, read_tables
from hcplens.streaming.deliveries import process_available_batches, read_deliveries
from hcplens.workspace import new_run_dir, run_concurrently

# These columns are null in canonical records, so those records sort before any update.
UPDATE_ORDER = ("changed_at", "update_id")
TRACKED_COLUMNS = ("state", "specialty", "status")


def _normalize_updates(updates: DataFrame) -> DataFrame:
    """Drop updates with a null ``hcp_id`` and normalize labels to match the canonical roster."""
    return updates.filter(all_not_null("hcp_id")).withColumns(
        {"employment_type": canonical_employment(), "status": canonical_status()}
    )


def _drop_tombstones(records_df: DataFrame) -> DataFrame:
    return records_df.filter(~is_delete()).select(
        *ROSTER.columns, F.col("update_id").alias("last_update_id")
    )


def apply_roster_updates(hcps_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply all ``updates`` to the roster as `RosterStore` would, without persisting the result."""
    records_df = ROSTER_UPDATES.padded(hcps_df).unionByName(_normalize_updates(updates))
    return _drop_tombstones(latest_per_key(records_df, ["hcp_id"], UPDATE_ORDER))


class RosterStore:
    """Persisted canonical roster that accepts update batches in any order.

    Each record stores the timestamp and id of its latest update, and deleted HCPs are kept as
    tombstones, so late-arriving older updates have no effect.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._records = KeyedTable(
            spark, f"{base_dir}/roster", ROSTER_UPDATES.ddl, ["hcp_id"], UPDATE_ORDER
        )
        self.rejects = AppendTable(spark, f"{base_dir}/rejects", ROSTER_UPDATES.ddl)

    def load(self, hcps_df: DataFrame) -> None:
        """Load the initial canonical roster. No-op if it is already loaded."""
        self._records.upsert("canonical", ROSTER_UPDATES.padded(hcps_df))

    def apply(self, batch_id: str, updates: DataFrame) -> None:
        """Upsert one batch of updates, writing rows with a null id to the rejects table."""
        latest_df = latest_per_key(
            _normalize_updates(updates), ["hcp_id"], UPDATE_ORDER
        )
        run_concurrently(
            updates.sparkSession,
            partial(self._records.upsert, batch_id, latest_df),
            partial(self.rejects.append, batch_id, updates.filter(F.isnull("hcp_id"))),
        )

    def read(self) -> DataFrame:
        """Return the current roster with the id of each HCP's latest update."""
        return _drop_tombstones(self._records.read())


def build_roster_scd2(hcps_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per HCP and roster period with unchanged `TRACKED_COLUMNS`.

    Rows are numbered with distributed running totals and self-joined to adjacent rows on that
    number. This avoids skew, since no single task has to hold all of an HCP's updates.
    """
    records_df = ROSTER_UPDATES.padded(hcps_df).unionByName(_normalize_updates(updates))
    tracked_values = F.when(~is_delete(), F.struct(*TRACKED_COLUMNS))
    events_df = latest_per_key(
        records_df, ["hcp_id", "changed_at"], ["update_id"]
    ).select("hcp_id", "changed_at", tracked_values.alias("record"))
    numbered_df = with_running_totals(
        events_df, {"step": F.lit(1)}, ["changed_at"], ["hcp_id"]
    )
    changes_df = (
        _with_lead_value(numbered_df, "record", "record_before", offset=-1)
        .filter(~F.equal_null("record", "record_before"))
        .select("hcp_id", "record", F.col("changed_at").alias("valid_from"))
    )
    counters = {"step": F.lit(1), "version_no": all_not_null("record").cast("int")}
    periods_df = with_running_totals(changes_df, counters, ["valid_from"], ["hcp_id"])
    return (
        _with_lead_value(periods_df, "valid_from", "valid_to", offset=1)
        .filter(all_not_null("record"))
        .select(
            "hcp_id",
            F.col("version_no").cast("int"),
            "record.*",
            "valid_from",
            "valid_to",
        )
    )


def _with_lead_value(df: DataFrame, column: str, alias: str, offset: int) -> DataFrame:
    """Add ``lead(column, offset)`` per HCP as ``alias``, using a self-join on ``step``."""
    shifted_df = df.select("hcp_id", F.col("step") - offset, column).toDF(
        "hcp_id", "step", alias
    )
    return df.join(shifted_df, ["hcp_id", "step"], "left")


def roster_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert unprocessed update batches into the stored roster."""
    output_dir = output_dir or new_run_dir(spark, "roster_upsert")
    store = RosterStore(spark, output_dir)
    updates, _ = run_concurrently(
        spark,
        partial(read_deliveries, spark, data_dir, ROSTER_UPDATES, output_dir),
        lambda: store.load(build_canonical_roster(read_table(spark, data_dir, ROSTER))),
    )
    process_available_batches(updates, output_dir, store.apply)
    return store.read()


def roster_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write SCD Type 2 history to ``<output_dir>/roster_history`` for point-in-time reporting."""
    roster_df, updates = read_tables(spark, data_dir, ROSTER, ROSTER_UPDATES)
    path = f"{output_dir or new_run_dir(spark, 'roster_history')}/roster_history"
    return write_parquet(
        build_roster_scd2(build_canonical_roster(roster_df), updates), path
    )
