"""Erase data for HCPs deleted from the roster across the stored copies of the five feeds.

Layout of ``output_dir``::

    tables/<feed>.parquet   stored feeds, usable as the ``data_dir`` of other jobs
    staging/<feed>.parquet  retained rows, used to rewrite the table
    tallies/                audit counts for each erasure, recorded before any data changes
    receipt/                erasure report from the latest run

Unlike the other maintained tables, these are not versioned. The two copies of a feed are
overwritten in place sequentially, so one is always complete after a failure. Inputs are read-only.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null, total
from hcplens.functions.labels import is_delete
from hcplens.functions.text import normalize_id
from hcplens.jobs.roster_changes import UPDATE_ORDER
from hcplens.operators.joins import lookup_join, broadcast_or_skew_join, union_by_name
from hcplens.operators.ordering import latest_per_key
from hcplens.sources.files import HadoopFileSystem
from hcplens.sources.schemas import FEEDS, ROSTER_UPDATES, Feed
from hcplens.sources.sinks import write_parquet
from hcplens.sources.stored import AppendTable
from hcplens.sources.tables import read_table, read_tables, table_path
from hcplens.workspace import materialise_as_table, new_run_dir, run_concurrently

ERASURE_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, erased_rows bigint, erased_hcps bigint"
)


def get_deleted_ids(updates: DataFrame) -> DataFrame:
    """Return the distinct normalized ids (``match_form``) whose latest update is a delete."""
    latest_df = latest_per_key(
        updates.filter(all_not_null("hcp_id")), ["hcp_id"], UPDATE_ORDER
    )
    return (
        latest_df.filter(is_delete())
        .select(normalize_id("hcp_id").alias("match_form"))
        .distinct()
    )


class ErasableFeeds:
    """Stored copies of the five feeds. Rejects existing directories not created by this job."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._tables = f"{base_dir}/tables"
        self._staging = f"{base_dir}/staging"
        self._tallies = AppendTable(spark, f"{base_dir}/tallies", ERASURE_REPORT_SCHEMA)
        for path in (self._tables, self._staging):
            if not self._files.exists(path):
                self._files.touch(f"{path}/_ERASABLE")
            elif not self._files.exists(f"{path}/_ERASABLE"):
                raise FileExistsError(
                    f"{path} was not made by this job; choose another folder"
                )

    def load(self, feed: Feed, df: DataFrame) -> None:
        """Write ``df`` unless the feed is already stored, or resume an interrupted rewrite."""
        if self._is_complete(self._tables, feed):
            return
        if self._is_complete(self._staging, feed):
            df = read_table(self._spark, self._staging, feed)
        self._replace(self._tables, feed, df)

    def read(self, feed: Feed) -> DataFrame:
        """Read the current stored copy of a feed."""
        return read_table(self._spark, self._tables, feed)

    def erase(self, deletes_df: DataFrame) -> DataFrame:
        """Erase all rows matching `get_deleted_ids`, verify that none remain, and return a report.

        An erasure is identified by its set of ids, so a rerun returns the same report.
        """
        id_count, digest = deletes_df.agg(
            F.count("*"), F.hex(F.bit_xor(F.xxhash64("match_form")))
        ).first()
        erasure_id = f"{id_count}-ids-{digest or 0}"
        counts_df = self._census(deletes_df)
        self._tallies.append(erasure_id, counts_df)

        affected = {
            row.table_name for row in counts_df.filter("erased_rows > 0").collect()
        }
        if affected:
            rewrites = (
                partial(self._rewrite, f, deletes_df)
                for f in FEEDS
                if f.name in affected
            )
            run_concurrently(self._spark, *rewrites)
            counts_df = self._census(deletes_df)
            if not counts_df.filter("erased_rows > 0").isEmpty():
                raise RuntimeError(
                    "rows of removed HCPs are still stored after the erasure"
                )
        remaining_df = counts_df.select(
            "table_name", F.col("rows_before").alias("rows_left"), "ids_left"
        )
        return self._tallies.read_deliveries(erasure_id).join(
            remaining_df, "table_name"
        )

    def _census(self, deletes_df: DataFrame) -> DataFrame:
        """Count total rows, rows and HCPs to erase, and remaining ids for each stored table."""
        is_removed = all_not_null("is_removed")

        def compute_counts(feed: Feed) -> DataFrame:
            id_counts_df = _with_normalized_id(
                self.read(feed).groupBy("hcp_id").count()
            )
            flags_df = deletes_df.withColumn("is_removed", F.lit(True))
            return lookup_join(id_counts_df, flags_df, ["match_form"], "left").agg(
                F.lit(feed.name).alias("table_name"),
                total("count").alias("rows_before"),
                total("count", is_removed).alias("erased_rows"),
                F.count_distinct(F.when(is_removed, F.col("match_form"))).alias(
                    "erased_hcps"
                ),
                F.count_if(all_not_null("hcp_id") & ~is_removed).alias("ids_left"),
            )

        return materialise_as_table(union_by_name(map(compute_counts, FEEDS)))

    def _rewrite(self, feed: Feed, deletes_df: DataFrame) -> None:
        df = _with_normalized_id(self.read(feed))
        self._replace(
            self._staging,
            feed,
            broadcast_or_skew_join(df, deletes_df, ["match_form"], "left_anti"),
        )
        self._replace(self._tables, feed, read_table(self._spark, self._staging, feed))

    def _replace(self, base_dir: str, feed: Feed, df: DataFrame) -> None:
        path = table_path(base_dir, feed)
        write_parquet(df.select(*feed.columns), path)
        self._files.touch(self._marker(path))

    def _is_complete(self, base_dir: str, feed: Feed) -> bool:
        path = table_path(base_dir, feed)
        return self._files.exists(path) and self._files.exists(self._marker(path))

    def _marker(self, path: str) -> str:
        """Return the marker path, which embeds the table size so missing files invalidate it."""
        return f"{path}/_COMPLETE_WITH_{self._files.extent(path).size}_BYTES"


def _with_normalized_id(df: DataFrame) -> DataFrame:
    return df.withColumn("match_form", normalize_id("hcp_id"))


def hcp_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase deleted HCPs from stored feeds, ignoring id case and padding, and return a report."""
    output_dir = output_dir or new_run_dir(spark, "hcp_erasure")
    *feed_dfs, updates = read_tables(spark, data_dir, *FEEDS, ROSTER_UPDATES)
    store = ErasableFeeds(spark, output_dir)
    run_concurrently(
        spark, *(partial(store.load, *args) for args in zip(FEEDS, feed_dfs))
    )
    return write_parquet(store.erase(get_deleted_ids(updates)), f"{output_dir}/receipt")
