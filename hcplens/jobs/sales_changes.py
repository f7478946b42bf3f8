"""Apply restatements (late corrections and deletes) to the sales table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from hcplens.functions.columns import all_not_null
from hcplens.functions.labels import is_delete
from hcplens.operators.joins import hot_keys, lookup_join
from hcplens.operators.ordering import latest_per_key
from hcplens.sources.schemas import SALES, SALES_RESTATEMENTS
from hcplens.sources.stored import (
    MONTH,
    AppendTable,
    MonthlyTable,
    collect_distinct_dates,
    with_month,
)
from hcplens.sources.tables import read_table
from hcplens.streaming.deliveries import process_available_batches, read_deliveries
from hcplens.workspace import new_run_dir, run_concurrently

SALES_KEY = ("hcp_id", "week_start", "channel")
RESTATEMENT_ORDER = ("changed_at", "restatement_id")

# Compact the affected monthly partitions once this many deliveries are pending.
MAX_PENDING_DELIVERIES = 16

_INITIAL_LOAD_ID = "as-reported"


def _has_key() -> Column:
    return all_not_null("hcp_id", "week_start")


def _upsert_restatements(existing: DataFrame, restatements: DataFrame) -> DataFrame:
    """Replace all rows of each restated key with its latest restatement, existing or incoming."""
    existing = existing.select(*restatements.columns)
    was_restated = all_not_null("restatement_id")
    candidates = existing.filter(was_restated).unionByName(restatements)
    restated_keys = restatements.select(*SALES_KEY).distinct()
    as_reported = existing.filter(~was_restated)
    skewed_keys = hot_keys(existing, SALES_KEY)
    unchanged = lookup_join(
        as_reported, restated_keys, SALES_KEY, "left_anti", skewed_keys
    )
    return unchanged.unionByName(
        latest_per_key(candidates, SALES_KEY, RESTATEMENT_ORDER)
    )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~is_delete()).select(*SALES.columns, "restatement_id")


def apply_sales_restatements(sales: DataFrame, restatements: DataFrame) -> DataFrame:
    """Apply all ``restatements`` as a `SalesStore` would, without persisting anything."""
    return _drop_tombstones(
        _upsert_restatements(
            SALES_RESTATEMENTS.padded(sales), restatements.filter(_has_key())
        )
    )


class SalesStore:
    """Weekly sales partitioned by month, with support for out-of-order restatements.

    A restated row keeps its restatement's timestamp and id, and deletes are kept as tombstones,
    so a late-arriving older restatement has no effect.

    Even a small delivery affects most months, so the store uses merge-on-read. Deliveries are
    appended to a change log and are visible to readers immediately. `compact` later merges them
    into the monthly partitions in bulk.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = SALES_RESTATEMENTS.ddl
        self._months = MonthlyTable(
            spark, f"{base_dir}/sales", f"{schema}, {MONTH} date"
        )
        self._changes = AppendTable(spark, f"{base_dir}/changes", schema)
        self.rejects = AppendTable(spark, f"{base_dir}/rejects", schema)

    def load(self, sales: DataFrame) -> None:
        """Load the originally reported sales. Idempotent; must run before any restatement."""
        if self._months.deliveries()[:1] not in ([], [_INITIAL_LOAD_ID]):
            raise RuntimeError(
                "the sales must be loaded before any restatement is applied"
            )
        reported = with_month(SALES_RESTATEMENTS.padded(sales), "week_start")
        self._months.replace_months(_INITIAL_LOAD_ID, reported)

    def apply(self, delivery_id: str, restatements: DataFrame) -> None:
        """Apply one delivery, rejecting rows with a null ``hcp_id`` or ``week_start``."""
        run_concurrently(
            restatements.sparkSession,
            partial(self._changes.append, delivery_id, restatements.filter(_has_key())),
            partial(self.rejects.append, delivery_id, restatements.filter(~_has_key())),
        )
        if len(self._pending()) >= MAX_PENDING_DELIVERIES:
            self.compact()

    def compact(self) -> None:
        """Merge pending deliveries into the affected monthly partitions so reads need no join."""
        pending = self._pending()
        if pending:
            changes = with_month(self._changes.read_deliveries(*pending), "week_start")
            existing = self._months.read_months(collect_distinct_dates(changes, MONTH))
            self._months.replace_months(
                pending[-1], _upsert_restatements(existing, changes)
            )

    def read(self) -> DataFrame:
        """Return the current sales, with the ``restatement_id`` of each corrected row."""
        pending = self._pending()
        existing = self._months.read()
        return _drop_tombstones(
            _upsert_restatements(existing, self._changes.read_deliveries(*pending))
            if pending
            else existing
        )

    def _pending(self) -> list[str]:
        """Return the uncompacted delivery ids. Each compaction is named after its last delivery."""
        applied = self._changes.deliveries()
        compactions = [
            name for name in self._months.deliveries() if name != _INITIAL_LOAD_ID
        ]
        return applied[applied.index(compactions[-1]) + 1 :] if compactions else applied


def sales_restatement_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Merge unprocessed restatement deliveries into the sales store and return the current sales.

    Compaction runs once enough deliveries are pending. Set ``compact`` to force it.
    """
    output_dir = output_dir or new_run_dir(spark, "sales_restatement_merge")
    store = SalesStore(spark, output_dir)
    restatements, _ = run_concurrently(
        spark,
        partial(read_deliveries, spark, data_dir, SALES_RESTATEMENTS, output_dir),
        lambda: store.load(read_table(spark, data_dir, SALES)),
    )
    process_available_batches(restatements, output_dir, store.apply)
    if compact:
        store.compact()
    return store.read()
