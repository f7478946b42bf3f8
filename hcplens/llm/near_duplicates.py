"""Group near-duplicate documents using an inverted index over MinHash coordinates.

Documents with identical shingle sets collapse into one node. Each node is indexed under every
(coordinate, value) pair in its signature, and two nodes form a candidate pair if they share at
least T of their K posting lists.

- Prefix filtering. With posting lists sorted by length, a candidate pair must share a list among
  the first K - T + 1 of both nodes, so only those are merged. Long lists caused by boilerplate are
  skipped, and their collisions are counted by comparing the two signatures (Li, Lu and Lu,
  "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008).
- Cell assignment. Each node is assigned to the cell of the most central node in its posting lists
  and is compared with that leader first. This connects a large group with linear work.
- Exhaustive search. Merging the posting lists, excluding a node's own cell, finds the other cells
  that contain a candidate for it. The node is compared with all members of those cells, and with
  those of its own cell unless it matched the leader. No edge that could merge groups is skipped.

Comparisons run in tiles of bounded size, verify each edge against the exact shingle sets, and
return only edges that merge components. Candidate pairs are never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hcplens.llm.batches import to_list_array, to_numpy_matrix, sanitize_utf8, map_texts
from hcplens.llm.documents import (
    KEY,
    select_with_key,
    select_key_and_text,
    with_row_id,
    pack_row,
)
from hcplens.llm.minhash import Similarity
from hcplens.llm.tiles import map_tiles, build_tiles
from hcplens.operators.components import connected_components
from hcplens.operators.joins import (
    hot_keys,
    lookup_join,
    prefiltered_anti_join,
    pick,
    split_by_bitmap_filter,
    skew_aware_join,
    union_by_name,
)
from hcplens.workspace import materialise_as_table

STANDARD_SIMILARITY = Similarity()


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = STANDARD_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    it equals ``doc_id``. Texts without words have no shingles or edges. ``component_id`` is null
    only if every id in the component is null. Duplicate rows get identical results.
    """
    return _assign_groups(docs, similarity).select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.equal_null("doc_id", "first.doc_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = STANDARD_SIMILARITY
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by row content.
    """
    duplicates = materialise_as_table(
        _assign_groups(docs, similarity).filter("group_rows > 1")
    )
    keys_to_drop = (
        duplicates.filter(~F.equal_null(F.struct(*KEY), "first"))
        .select(*KEY)
        .distinct()
    )
    possible_duplicates, unique_rows = split_by_bitmap_filter(
        select_with_key(docs, pack_row()), duplicates, KEY
    )
    deduplicated = possible_duplicates.groupBy(*KEY).agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_rows.union(
        lookup_join(deduplicated, keys_to_drop, KEY, "left_anti")
    ).select("row.*")


def _assign_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's key and shingle count, with its group's ``first`` key and row count."""
    signatures = _compute_signatures(docs, similarity)
    digests = signatures.drop("signature")
    digest_nodes = digests.groupBy("digest").agg(F.min("row_id").alias("node"))
    rows = materialise_as_table(
        skew_aware_join(digests, digest_nodes, ["digest"]).drop("digest")
    )
    nodes = prefiltered_anti_join(
        signatures, rows.filter("row_id != node"), ["row_id"]
    ).filter("n_shingles > 0")

    edges = _find_duplicate_edges(
        docs, nodes.withColumnRenamed("row_id", "node"), similarity
    )
    roots = connected_components(edges, "node", "other")
    rows = materialise_as_table(
        skew_aware_join(rows, roots, ["node"], "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    canonical_key = F.min_by(F.struct(*KEY), F.struct(F.isnull("doc_id"), *KEY))
    groups = rows.groupBy("root").agg(
        canonical_key.alias("first"), F.count("*").alias("group_rows")
    )
    return skew_aware_join(rows, groups, ["root"]).select(
        *KEY, "n_shingles", "first", "group_rows"
    )


def _compute_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_minhashes(texts: list[str]) -> tuple:
        sizes, digests, signatures = similarity.sign(texts)
        return sizes, digests, to_list_array(signatures)

    schema = "n_shingles long, digest binary, signature array<long>"
    # Fall back to the document key so that different documents without shingles are not grouped.
    digest = F.coalesce("digest", F.to_json(F.struct(*KEY)).cast("binary"))
    return with_row_id(
        map_texts(select_key_and_text(docs), compute_minhashes, schema).withColumn(
            "digest", digest
        )
    )


def _find_duplicate_edges(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return verified (``node``, ``other``) edges that span each near-duplicate component."""
    postings = materialise_as_table(_build_prefix_postings(nodes, similarity))
    hot_posting_keys = hot_keys(postings, ["key"])
    candidates = materialise_as_table(
        _build_candidates(docs, nodes, _assign_cells(postings, hot_posting_keys))
    )
    hot_cells = hot_keys(candidates, ["cell"])

    def build_tile_entry(is_probe: bool) -> Column:
        label_col = F.col("node").alias("label")
        probe_col = F.lit(is_probe).alias("probes")
        return F.struct("node", label_col, probe_col, "signature", "text")

    leaders = candidates.select(
        F.col("node").alias("cell"), build_tile_entry(False).alias("leader")
    )
    with_leader = lookup_join(
        candidates.filter("node != cell"), leaders, ["cell"], hot=hot_cells
    )
    leader_edges = materialise_as_table(
        _verify_edges(
            with_leader.select(F.array(build_tile_entry(True), "leader").alias("tile")),
            similarity,
        )
    )

    members = candidates.join(leader_edges, "node", "left").select(
        "node", "cell", "bytes", F.nvl("other", "node").alias("label")
    )
    probe_cells = _find_probe_cells(postings, hot_posting_keys, candidates, similarity)
    probes = union_by_name(
        [
            members.filter("label != cell"),
            members.drop("cell").join(probe_cells, "node"),
        ]
    ).withColumn("probes", F.lit(True))
    entries = materialise_as_table(
        union_by_name([probes, members.withColumn("probes", F.lit(False))])
    )
    tiles = build_tiles(
        entries, "cell", hot_cells, candidates.select("node", "signature", "text")
    )
    return leader_edges.union(_verify_edges(tiles, similarity))


def _build_prefix_postings(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each node's ``centrality`` and the ``key`` of each shared posting list in its prefix.

    Singleton posting lists sort first, so their only effect is to shorten the prefix.
    """
    postings = nodes.select("node", F.explode("signature").alias("key"))
    list_lengths = (
        postings.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1")
    )
    prefix_length = F.size("lists") - similarity.min_collisions + 1
    prefix = F.slice(F.sort_array("lists").key, 1, prefix_length)
    return (
        skew_aware_join(postings, list_lengths, ["key"])
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("length", "key")).alias("lists"),
            F.sum("length").alias("centrality"),
        )
        .filter(prefix_length > 0)
        .select("node", "centrality", F.explode(prefix).alias("key"))
    )


def _assign_cells(postings: DataFrame, hot_posting_keys: list[int]) -> DataFrame:
    """Assign nodes that share posting lists to the ``cell`` of the most central node in them."""
    leaders = postings.groupBy("key").agg(
        F.max(F.struct("centrality", "node")).alias("leader"),
        F.count("*").alias("members"),
    )
    shared_postings = lookup_join(
        postings, leaders.filter("members > 1"), ["key"], hot=hot_posting_keys
    )
    return shared_postings.groupBy("node").agg(F.max("leader").node.alias("cell"))


def _build_candidates(docs: DataFrame, nodes: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``signature``, ``text`` and their combined size in ``bytes`` to each node in ``cells``."""
    candidate_nodes = pick(nodes, materialise_as_table(cells), ["node"])
    return (
        pick(sanitize_utf8(select_key_and_text(docs)), candidate_nodes, KEY)
        .select("node", "cell", "signature", F.col("text").cast("binary"))
        .dropDuplicates(["node"])
        .withColumn("bytes", F.length("text") + 8 * F.size("signature"))
    )


def _find_probe_cells(
    postings: DataFrame,
    hot_posting_keys: list[int],
    candidates: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Pair each ``node`` with every other ``cell`` that has a member meeting the match threshold.

    When two nodes are in different cells, at least one is outside the largest cell of their posting
    list. That node probes the entire list, because the other node may be in any cell.
    """
    cell_postings = postings.join(candidates, "node").select("key", "node", "cell")
    largest_cells = (
        cell_postings.groupBy("key", "cell")
        .count()
        .groupBy("key")
        .agg(
            F.max_by("cell", F.struct("count", "cell")).alias("largest"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    is_outside_largest = F.col("cell") != F.col("largest")
    probe_flags = F.when(is_outside_largest, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    entries = lookup_join(
        cell_postings, largest_cells, ["key"], hot=hot_posting_keys
    ).select(
        *cell_postings.columns,
        F.explode(probe_flags).alias("probes"),
        F.lit(8 * similarity.coordinates).alias("bytes"),
    )
    # Truncating each coordinate to one byte adds very few false positives and no false negatives.
    sketch = F.transform("signature", lambda key: F.shiftright(key, 56).cast("byte"))
    tiles = build_tiles(
        entries,
        "key",
        hot_posting_keys,
        candidates.select("node", sketch.alias("sketch")),
    )

    def find_matching_cells(tile: pa.StructArray) -> Iterator[tuple[int, int]]:
        node_ids, cell_ids, is_probe = _fields_to_numpy(tile, "node", "cell", "probes")
        sketches = to_numpy_matrix(tile.field("sketch"), similarity.coordinates)
        for probe in np.flatnonzero(is_probe):
            is_target = ~is_probe & (cell_ids != cell_ids[probe])
            matched_cells = cell_ids[is_target][
                similarity.matching(sketches[probe], sketches[is_target])
            ]
            yield from (
                (node_ids[probe], cell_id) for cell_id in set(matched_cells.tolist())
            )

    return map_tiles(tiles, find_matching_cells, "node", "cell").distinct()


def _verify_edges(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the spanning edges of each tile, verified by exact Jaccard similarity."""

    def find_edges(tile: pa.StructArray) -> Iterator[tuple[int, int]]:
        node_ids, labels, is_probe = _fields_to_numpy(tile, "node", "label", "probes")
        signatures = to_numpy_matrix(tile.field("signature"), similarity.coordinates)
        texts = tile.field("text").to_pylist()
        for probe, member in similarity.spanning_links(
            texts, signatures, labels, is_probe
        ):
            yield node_ids[probe], node_ids[member]

    return map_tiles(tiles, find_edges, "node", "other")


def _fields_to_numpy(tile: pa.StructArray, *names: str) -> list[np.ndarray]:
    return [tile.field(name).to_numpy(zero_copy_only=False) for name in names]
