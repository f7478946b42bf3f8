"""Parquet tables with exactly-once batch writes.

Spark writes each batch to its own directory, which becomes visible only once its marker file
exists in ``_commits``. An interrupted write therefore leaves the table unchanged, a replayed batch
is detected by name, and files being read are never overwritten. A table supports one writer at a
time. Superseded directories are retained until the table's owner expires them.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hcplens.functions.dates import is_in_dates
from hcplens.operators.ordering import latest_per_key
from hcplens.sources.files import HadoopFileSystem

# Partition column for any table that has it.
MONTH = "month_start"
# Sort column for any `AppendTable` that has both it and `MONTH`.
DAY = "day"

# Commit types: a single batch, a full snapshot, or a compaction starting at an earlier commit.
_PART, _WHOLE, _SINCE = "part", "whole", "since"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A collection of days or month starts. None represents rows with a null date.
_Days = Collection[date | None]


def with_month(df: DataFrame, date_column: str) -> DataFrame:
    """Add the `MONTH` column by truncating a date or timestamp to the start of its month."""
    return df.withColumn(MONTH, F.trunc(F.to_date(date_column), "month"))


def with_day(df: DataFrame, date_column: str) -> DataFrame:
    """Add the `DAY` and `MONTH` columns, derived from a date or timestamp column."""
    return with_month(df.withColumn(DAY, F.to_date(date_column)), DAY)


def collect_distinct_dates(df: DataFrame, date_column: str) -> set[date | None]:
    """Collect the distinct dates of a date or timestamp column; a small set, at one per day."""
    return {row[0] for row in df.select(F.to_date(date_column)).distinct().collect()}


def to_month_starts(days: _Days) -> set[date | None]:
    """Return the `MONTH` partition values for ``days``."""
    return {day.replace(day=1) if day else None for day in days}


def filter_by_days(df: DataFrame, days: _Days) -> DataFrame:
    """Filter a stored table to ``days``, using partition pruning and row group skipping.

    Rows with a null `DAY` match every day of their month.
    """
    return df.filter(
        is_in_dates(MONTH, to_month_starts(days)) & is_in_dates(DAY, {*days, None})
    )


class _Commit(NamedTuple):
    """A committed batch. Its directory supersedes earlier commits from version ``first`` on."""

    folder: str
    delivery: str
    first: int


class StoredTable:
    """Base class that manages the commit log for the three table types."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._files = HadoopFileSystem(spark)
        self._known: list[_Commit] | None = None

    def deliveries(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [commit.delivery for commit in self._commits()]

    def current_folders(self) -> list[str]:
        """Return the directories in the current snapshot. All other data files are superseded."""
        return _folders_since(self._commits(), 0)

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        return self._scan(self.current_folders()).drop("commit")

    def _commits(self) -> list[_Commit]:
        """Return the cached commit log, refreshing it only if another writer has begun a commit."""
        if self._known is None or self._files.exists(
            self._begun_marker(len(self._known))
        ):
            markers = self._files.find(self.path, "_commits/*")
            self._known = [
                self._commit_of(marker.rsplit("/", 1)[1]) for marker in markers
            ]
        return self._known

    def _commit_of(self, marker: str) -> _Commit:
        commit_id, commit_type = marker.rsplit(".", 1)
        version, batch_name = commit_id.split("-", 1)
        start_version = {_PART: version, _WHOLE: 0}.get(
            commit_type, commit_type.removeprefix(_SINCE)
        )
        return _Commit(
            f"{self.path}/commit={commit_id}", batch_name, int(start_version)
        )

    def _begun_marker(self, version: int) -> str:
        return f"{self.path}/_begun/{version:09d}"

    def _next_commit(self, batch_name: str) -> str | None:
        """Return the commit ID to use for ``batch_name``, or None if it is already committed."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_name):
            raise ValueError(
                f"a delivery is named by letters, digits, _ . and -, not {batch_name!r}"
            )
        committed = self.deliveries()
        return None if batch_name in committed else f"{len(committed):09d}-{batch_name}"

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(
            [*self.schema.toNullable(), StructField("commit", StringType())]
        )
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*schema.names)

    def _write(
        self, batch_name: str, df: DataFrame, commit_type: str, months: _Days = ()
    ) -> bool:
        """Write and commit ``df``. Return False if the batch was already committed.

        A partition directory is created for each of ``months``, even if it has no rows.
        """
        commit_id = self._next_commit(batch_name)
        if commit_id is None:
            return False
        self._files.touch(self._begun_marker(len(self._known)))
        commit_dir = f"{self.path}/commit={commit_id}"
        partition_column = MONTH if MONTH in self.schema.names else None
        df.select(*self.schema.names).write.parquet(
            commit_dir, "overwrite", partition_column
        )
        for month in months:
            self._files.touch(f"{commit_dir}/{_partition_dir_name(month)}/_PRESENT")
        self._files.touch(f"{self.path}/_commits/{commit_id}.{commit_type}")
        self._known.append(self._commit_of(f"{commit_id}.{commit_type}"))
        return True


class AppendTable(StoredTable):
    """An append-only table with tiered compaction.

    Every ``fan_in``-th batch is compacted with the preceding ones, and likewise at each power of
    ``fan_in``. The number of directories to read and the write amplification both grow
    logarithmically with the number of batches. Compaction preserves each row's source batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, fan_in: int = 8
    ) -> None:
        super().__init__(spark, path, schema)
        self.columns = self.schema.names
        self.schema = StructType([*self.schema, StructField("origin", StringType())])
        self.fan_in = fan_in

    def append(self, batch_name: str, df: DataFrame) -> bool:
        """Append ``df`` idempotently. Return False if the batch was already committed."""
        commits, num_batches = self._commits(), 1
        while (len(commits) + 1) % (num_batches * self.fan_in) == 0:
            num_batches *= self.fan_in
        start_version = len(commits) + 1 - num_batches
        df = df.select(*self.columns, F.lit(None).cast("string").alias("origin"))
        if num_batches > 1:
            df = df.union(self._with_origin(_folders_since(commits, start_version)))
        if {MONTH, DAY} <= set(self.columns):
            # The row hash spreads a large day across tasks to avoid skew.
            partitioned_df = df.repartitionByRange(DAY, F.xxhash64(*self.columns))
            df = partitioned_df.sortWithinPartitions(MONTH, DAY)
        return self._write(
            batch_name, df, f"{_SINCE}{start_version}" if num_batches > 1 else _PART
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        return super().read().drop("origin")

    def read_deliveries(self, *batch_names: str) -> DataFrame:
        """Read the rows appended by the given batches."""
        commits = self._commits()
        versions = [
            i for i, commit in enumerate(commits) if commit.delivery in batch_names
        ]
        commit_ids = [commits[version].folder.rsplit("=", 1)[1] for version in versions]
        df = self._with_origin(
            _folders_since(commits, min(versions, default=len(commits)))
        )
        return df.filter(F.col("origin").isin(commit_ids)).drop("origin")

    def _with_origin(self, paths: Sequence[str]) -> DataFrame:
        """Read ``paths`` with ``origin`` set to the commit that first wrote each row."""
        return self._scan(paths).select(
            *self.columns, F.nvl("origin", "commit").alias("origin")
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key.

    Reads keep the row with the highest ``version``, breaking ties by latest commit. An upsert
    normally writes only its own rows. Once there are ``max_parts`` directories, the next upsert
    compacts the table into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        max_parts: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.version = list(version)
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        """Read the latest committed row for each key."""
        paths = self.current_folders()
        df = self._scan(paths)
        return (self._newest(df) if len(paths) > 1 else df).drop("commit")

    def upsert(self, batch_name: str, df: DataFrame) -> bool:
        """Upsert ``df``, whose keys must be unique. Return False if already committed."""
        paths = self.current_folders()
        if len(paths) < self.max_parts:
            return self._write(batch_name, df, _PART)
        commit_column = F.lit(self._next_commit(batch_name)).alias("commit")
        combined_df = self._scan(paths).union(
            df.select(*self.schema.names, commit_column)
        )
        return self.replace(batch_name, self._newest(combined_df))

    def replace(self, batch_name: str, df: DataFrame) -> bool:
        """Overwrite the table with ``df``. Return False if the batch was already committed."""
        return self._write(batch_name, df, _WHOLE)

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [*self.version, "commit"])


class MonthlyTable(StoredTable):
    """A table partitioned by `MONTH`, where each batch overwrites only the affected partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path, schema)
        self._newest: dict[str, str] = {}
        self._commits_seen = 0

    def current_folders(self) -> list[str]:
        """Return the latest committed directory for each month partition."""
        for commit in self._commits()[self._commits_seen :]:
            for partition_dir in self._files.find(commit.folder, f"{MONTH}=*"):
                self._newest[partition_dir.rsplit("/", 1)[1]] = partition_dir
            self._commits_seen += 1
        return list(self._newest.values())

    def read_months(self, months: _Days) -> DataFrame:
        """Read the partitions for ``months``, given as month start dates."""
        partition_names = tuple(map(_partition_dir_name, months))
        paths = [
            path for path in self.current_folders() if path.endswith(partition_names)
        ]
        return self._scan(paths).drop("commit")

    def replace_months(
        self, batch_name: str, df: DataFrame, extra_months: _Days = ()
    ) -> bool:
        """Overwrite the partitions in ``df``. Return False if the batch was already committed.

        Partitions in ``extra_months`` are overwritten even if ``df`` has no rows for them.
        """
        # Rebalancing writes a small month as one file and splits a large one across tasks.
        return self._write(batch_name, df.hint("rebalance", MONTH), _PART, extra_months)


def _folders_since(commits: Sequence[_Commit], start_version: int) -> list[str]:
    """Return the active directories covering commits from ``start_version`` on, oldest first."""
    paths, version = [], len(commits) - 1
    while version >= start_version:
        paths.append(commits[version].folder)
        version = commits[version].first - 1
    return paths[::-1]


def _partition_dir_name(month: date | None) -> str:
    return f"{MONTH}={month or _NULL_PARTITION}"
