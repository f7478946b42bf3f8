"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Scratch tables can hold full texts, which Zstandard compresses much better than the default codec.
SCRATCH_CODEC = "zstd"

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory configured by ``spark.checkpoint.dir`` or the SparkContext.

    If neither is set, a local session falls back to a temporary directory. On a cluster this
    raises an error, because executors cannot access a driver-local directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="hcplens-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the checkpoint directory for one run of ``job_name``."""
    return f"{get_checkpoint_dir(spark)}/hcplens/{job_name}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint and truncate their lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_as_table(rows: DataFrame) -> DataFrame:
    """Like `materialise`, but write ``rows`` to Parquet and read them back.

    Slower to write, but compressed and with accurate size statistics. A checkpoint inherits its
    plan's size estimate, which an iterative self-join squares on every iteration.
    """
    path = new_run_dir(rows.sparkSession, "scratch")
    rows.write.parquet(path, compression=SCRATCH_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
