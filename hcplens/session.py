"""SparkSession creation and configuration."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

from hcplens.sources.files import HadoopFileSystem

# Target on-disk bytes per shuffle partition. Rows are several times larger in memory than in
# Parquet, and adaptive query execution coalesces shuffle partitions that turn out to be small.
BYTES_PER_PARTITION = 128 * 2**20
MAX_PARTITIONS = 100_000

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark otherwise averages shuffle block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("hcplens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SETTINGS, **(config_overrides or {})}
    ).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    config_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(config_key, None) is None:
        n_partitions = math.ceil(
            HadoopFileSystem(spark).extent(data_dir).size / BYTES_PER_PARTITION
        )
        parallelism = spark.sparkContext.defaultParallelism
        spark.conf.set(config_key, min(max(n_partitions, parallelism), MAX_PARTITIONS))
