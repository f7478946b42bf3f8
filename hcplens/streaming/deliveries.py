"""Helpers for reading tables as file streams and writing micro-batches to stored tables."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hcplens.sources.files import HadoopFileSystem
from hcplens.sources.schemas import Table
from hcplens.sources.tables import table_path
from hcplens.workspace import run_concurrently

# Split a backlog into at least this many micro-batches, or more if the file limit requires it.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# Defaults that the session can override. State without a watermark outgrows the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()


def read_deliveries(
    spark: SparkSession, data_dir: str, table: Table, output_dir: str
) -> DataFrame:
    """Read a table as a stream and validate it against its declared schema.

    A directory is streamed in place, and files added later are picked up as new batches. Spark
    cannot stream part of a file, so a single-file table is first split into consecutive chunks
    under ``output_dir``.
    """
    source = table_path(data_dir, table)
    static_df = spark.read.parquet(source)
    table.conform(static_df)
    if not HadoopFileSystem(spark).is_folder(source):
        source = _split_into_files(
            static_df, source, f"{output_dir}/landing/{table.name}"
        )
    return table.conform(
        create_batched_reader(spark, source).schema(static_df.schema).parquet(source)
    )


def create_batched_reader(spark: SparkSession, path: str) -> DataStreamReader:
    """Create a stream reader that splits the backlog in ``path`` into several micro-batches."""
    files_per_batch = max(
        HadoopFileSystem(spark).extent(path).files // BACKLOG_BATCHES, 1
    )
    return spark.readStream.options(
        maxFilesPerTrigger=min(files_per_batch, MAX_FILES_PER_BATCH),
        # By default, Spark silently skips files over a week older than the newest it has seen.
        maxFileAge="36500d",
    )


def read_all_deliveries(
    spark: SparkSession, data_dir: str, tables: Sequence[Table], output_dir: str
) -> list[DataFrame]:
    """Call `read_deliveries` concurrently for several tables."""
    readers = (
        partial(read_deliveries, spark, data_dir, table, output_dir) for table in tables
    )
    return run_concurrently(spark, *readers)


def _split_into_files(df: DataFrame, source: str, landing_dir: str) -> str:
    """Split a file into chunks in ``landing_dir``, unless already done, and return that path."""
    fs = HadoopFileSystem(df.sparkSession)
    marker = f"{landing_dir}/_CUT_FROM_{fs.extent(source).size}_BYTES"
    if not fs.exists(marker):
        if fs.find(landing_dir, "_CUT_FROM_*"):
            raise RuntimeError(
                f"{source} has changed since it was streamed; deliver into a folder instead"
            )
        rows_per_file = max(math.ceil(df.count() / BACKLOG_BATCHES), 1)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            landing_dir, mode="overwrite"
        )
        fs.touch(marker)
    return landing_dir


def process_available_batches(
    stream: DataFrame,
    output_dir: str,
    write_batch: Callable[[str, DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch(batch_name, df)`` for each available micro-batch, then return.

    On restart, Spark replays the unfinished batch with the same rows and batch ID. Stored tables
    commit each batch name only once, so together they provide exactly-once semantics.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(lambda df, batch_id: write_batch(f"batch-{batch_id}", df))
    )
    with _temporary_default_settings(stream.sparkSession, STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_available_updates(
    aggregated_stream: DataFrame,
    output_dir: str,
    write_batch: Callable[[str, DataFrame], bool],
) -> None:
    """Run `process_available_batches` in update mode, so each batch has only the changed groups.

    ``write_batch`` returns False if the batch was already committed. That batch is still evaluated
    with a noop write, because otherwise Spark would not commit the state the next batch needs.
    """

    def write_or_evaluate(batch_name: str, df: DataFrame) -> None:
        if not write_batch(batch_name, df):
            df.write.format("noop").mode("overwrite").save()

    process_available_batches(
        aggregated_stream, output_dir, write_or_evaluate, "update"
    )


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset Spark configs so a starting query can copy them."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
