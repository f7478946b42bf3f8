"""Tiled comparison of a group's probe nodes against all of its members.

Probes and members are hashed into separate buckets (strips). A tile pairs one probe strip with one
member strip. A task holds only one tile regardless of group size, and the tiles of a large group
are distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hcplens.llm.batches import Batches
from hcplens.operators.joins import lookup_join

STRIP_BYTES = 2**20


def build_tiles(
    entries: DataFrame, group: str, hot: Sequence[int], payloads: DataFrame
) -> DataFrame:
    """Group entries into ``tile`` rows that cover each probe-member pair of a group exactly once.

    ``entries`` has the ``group`` key, a ``node``, its size in ``bytes``, and a ``probes`` flag
    (false for members). ``payloads`` holds the wide columns of each node and is joined last.
    ``hot`` identifies the skewed groups, as returned by `hot_keys`.
    """
    is_probe = F.col("probes")

    def count_strips(condition: Column) -> Column:
        strips_needed = F.ceil(F.sum(F.when(condition, F.col("bytes"))) / STRIP_BYTES)
        return F.least(strips_needed, F.count_if(condition))

    grid_sizes = entries.groupBy(group).agg(
        count_strips(is_probe).alias("rows"), count_strips(~is_probe).alias("cols")
    )
    n_strips = F.when(is_probe, F.col("rows")).otherwise(F.col("cols"))
    n_replicas = F.when(is_probe, F.col("cols")).otherwise(F.col("rows"))
    strip_id = F.pmod(F.xxhash64("node"), n_strips)
    tile_key = F.when(is_probe, F.array(strip_id, "faced")).otherwise(
        F.array("faced", strip_id)
    )
    entry = F.struct(
        *entries.drop(group, "bytes").columns, *payloads.drop("node").columns
    )
    return (
        lookup_join(
            entries, grid_sizes.filter("rows > 0 AND cols > 0"), [group], hot=hot
        )
        .join(payloads, "node")
        .withColumn("faced", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .groupBy(group, tile_key.alias("place"))
        .agg(
            F.collect_list(entry).alias("tile"),
            (F.min(is_probe) < F.max(is_probe)).alias("has_both"),
        )
        .filter("has_both")
        .select("tile")
    )


def map_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.StructArray], Iterable[tuple]],
    *columns: str,
) -> DataFrame:
    """Apply ``compare`` to each ``tile`` and return its output rows as ``columns`` of type long."""

    def compare_batches(batches: Batches) -> Batches:
        for batch in batches:
            if rows := [row for tile in batch["tile"] for row in compare(tile.values)]:
                yield pa.record_batch(list(np.array(rows).T), list(columns))

    return tiles.mapInArrow(
        compare_batches, ", ".join(f"{name} long" for name in columns)
    )
