"""Partition documents into shards of nearly equal byte size, co-locating identical texts.

Groups of identical texts are assigned with the differencing method of Karmarkar and Karp (1982).
The method is sequential, so large inputs are first hash-partitioned into blocks, which are each
split into a few bundles in parallel. The bundles become the items of the next level, until few
enough remain to partition directly into shards. A very large group gets its own bundle, so it can
still be balanced against the others. One block per level stays unbundled, leaving small items to
fine-tune the final balance.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hcplens.llm.documents import doc_id, with_row_id, text, pack_row
from hcplens.operators.joins import skew_aware_join
from hcplens.operators.ordering import with_running_totals
from hcplens.workspace import materialise_as_table

BUNDLES_PER_SHARD = 4
ITEMS_PER_BUNDLE = 128
# The last level runs as a single task, so limit its input to this many blocks' worth of items.
LAST_LEVEL_BLOCKS = 4


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each input row.

    The size is the text's UTF-8 byte length plus one for a separator. Identical texts share a
    shard, even if this causes skew; null and empty texts are treated as identical, with size 1 and
    checksum 0. Slots are zero-based row numbers within a shard, ordered by id with nulls first.
    Duplicate rows each get their own slot. With fewer distinct texts than shards, some shards
    are empty.
    """
    assignments = _assign_shards_and_slots(_compute_doc_sizes(docs), n_shards)
    return assignments.select("doc_id", "size", "text_crc32", "shard", "slot")


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add or overwrite the ``shard`` and ``slot`` columns, computed as in `assign_shards`."""
    sized_docs = _compute_doc_sizes(docs, pack_row())
    assignments = _assign_shards_and_slots(sized_docs.drop("row"), n_shards).select(
        "row_id", "shard", "slot"
    )
    sharded_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return (
        sized_docs.join(assignments, "row_id")
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of `shard_documents` to a new Parquet directory, partitioned by shard.

    Multiple tasks write each shard. Reading its files in name order yields rows in slot order.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def partition_by_differencing(sizes: Sequence[int], n_parts: int) -> list[int]:
    """Assign each item to a part by the largest differencing method. Part 0 has the largest sum.

    Each item starts as its own partial partition. The two with the greatest difference between
    their largest and smallest subset sums are merged, pairing largest with smallest, until one
    partition remains.
    """
    # A partial partition lists its non-empty subsets as (total, representative), largest first.
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, tie_breaker, subsets = heapq.heappop(heap)
        _, _, other_subsets = heapq.heappop(heap)
        n_empty = n_parts - len(subsets)
        for offset, (total, member) in enumerate(other_subsets[n_empty:], 1):
            target_total, target_member = subsets[-offset]
            subsets[-offset] = (target_total + total, target_member)
            merges.append((member, target_member))
        subsets = sorted(subsets + other_subsets[:n_empty], reverse=True)
        min_total = subsets[-1][0] if len(subsets) == n_parts else 0
        heapq.heappush(heap, (min_total - subsets[0][0], tie_breaker, subsets))

    assignments = [0] * len(sizes)
    for part, (_, member) in enumerate(heap[0][2] if heap else []):
        assignments[member] = part
    for member, parent in reversed(merges):
        assignments[member] = assignments[parent]
    return assignments


def _compute_doc_sizes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    text_bytes = text().cast("binary")
    return with_row_id(
        docs.select(
            doc_id(),
            # Hash collisions are harmless: they only put different texts in the same shard.
            F.xxhash64(text_bytes).alias("item"),
            (F.length(text_bytes).cast("long") + 1).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            *extra_cols,
        )
    )


def _assign_shards_and_slots(df: DataFrame, n_shards: int) -> DataFrame:
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    item_shards = materialise_as_table(_assign_item_shards(df, n_shards))
    assignments = materialise_as_table(skew_aware_join(df, item_shards, ["item"]))
    ranked = with_running_totals(
        assignments, {"rank": F.lit(1)}, ["doc_id", "item", "row_id"], ["shard"]
    )
    return ranked.select(*assignments.columns, (F.col("rank") - 1).alias("slot"))


def _assign_item_shards(df: DataFrame, n_shards: int, level: int = 0) -> DataFrame:
    """Recursively compute ``(item, shard)`` assignments from ``item`` and ``size`` columns."""
    items = materialise_as_table(df.groupBy("item").agg(F.sum("size").alias("size")))
    n_bundles = BUNDLES_PER_SHARD * n_shards
    n_blocks = -(-items.count() // (n_bundles * ITEMS_PER_BUNDLE))
    if n_blocks <= LAST_LEVEL_BLOCKS:
        assignments = _partition_blocks(
            items.withColumn("block", F.lit(0).cast("long")), n_shards
        )
        return assignments.select("item", F.col("part").alias("shard"))

    block_id = F.pmod(F.xxhash64("item", F.lit(level)), F.lit(n_blocks))
    bundle_id = F.when(F.col("block") == 0, F.col("item")).otherwise(
        F.xxhash64("block", "part", F.lit(level))
    )
    bundled_items = materialise_as_table(
        _partition_blocks(items.withColumn("block", block_id), n_bundles).select(
            F.col("item").alias("member"), bundle_id.alias("item"), "size"
        )
    )
    bundle_shards = _assign_item_shards(bundled_items, n_shards, level + 1)
    return bundled_items.join(bundle_shards, "item").select(
        F.col("member").alias("item"), "shard"
    )


def _partition_blocks(items: DataFrame, n_parts: int) -> DataFrame:
    """Partition each ``block`` independently and add each item's assigned ``part``."""

    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        assignments = partition_by_differencing(block["size"].to_pylist(), n_parts)
        return block.append_column("part", pa.array(assignments, pa.int32()))

    return items.groupBy("block").applyInArrow(
        partition_block, "item long, size long, block long, part int"
    )
