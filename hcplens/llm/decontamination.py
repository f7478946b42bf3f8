"""Detect and remove documents that contain an exact or fuzzy match of a benchmark item.

The benchmark is broadcast in size-bounded blocks, with one corpus scan per block, to avoid
shuffling the corpus. `hcplens.llm.edit_search` does the matching on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hcplens.llm.batches import ROW_BYTES, Batches, split_batches, sanitize_utf8
from hcplens.llm.documents import (
    KEY,
    select_with_key,
    select_key_and_text,
    let,
    split_words,
    text,
    pack_row,
)
from hcplens.llm.edit_search import Match, PieceIndex
from hcplens.operators.joins import lookup_join, prefiltered_anti_join, union_by_name
from hcplens.workspace import materialise_as_table

ERROR_PERCENT = 25
PASSAGE_WORDS = 100
SEPARATORS = r"^\p{L}\p{N}\p{M}"
BENCHMARK_BLOCK_CHARS = 2**22
MATCH_COLUMNS = ["item_id", "distance", "item_words", "start", "end"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and a ``matches`` array, sorted by item, for each row of ``docs``.

    ``benchmark`` has an integer ``item_id`` and a ``text`` column. An item matches a document span
    if their word-level edit distance is at most ``error_percent`` of the item's word count, rounded
    down. Words are runs of letters and digits; case, punctuation and whitespace are ignored. Each
    match has ``item_id``, ``distance``, ``item_words`` and the ``start`` and exclusive ``end``, in
    code points, of the closest span. Ties go to the first span.

    Items longer than ``passage_words`` are also split into passages of that length with 50%
    overlap, each of which produces its own matches. With the defaults, this finds every verbatim
    100-word excerpt regardless of item length.

    Texts and items without words never match. All other items are searched for, even if very short
    or missing an id. Duplicate items produce one match; duplicate documents produce identical rows.
    """
    matches = F.sort_array(F.collect_set(F.struct(*MATCH_COLUMNS))).alias("matches")
    matches_by_doc = (
        _find_matches(docs, benchmark, error_percent, passage_words)
        .groupBy(*KEY)
        .agg(matches)
    )
    return lookup_join(select_with_key(docs), matches_by_doc, KEY, "left").select(
        "doc_id", F.coalesce("matches", F.array()).alias("matches")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` with no `find_contamination` match, preserving all columns."""
    contaminated_keys = (
        _find_matches(docs, benchmark, error_percent, passage_words)
        .select(*KEY)
        .distinct()
    )
    return prefiltered_anti_join(
        select_with_key(docs, pack_row()), contaminated_keys, KEY
    ).select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, error_percent: int, passage_words: int
) -> DataFrame:
    if not 0 <= error_percent < 100:
        raise ValueError("the error budget must be a percentage below 100")
    if passage_words < 2:
        raise ValueError("a passage needs at least two words")
    texts = sanitize_utf8(select_key_and_text(docs))
    patterns = F.explode(F.array_append(_split_passages(passage_words), text()))
    items = benchmark.select(F.col("item_id").cast("long"), patterns.alias("text"))
    return union_by_name(
        _search_item_block(texts, block, error_percent)
        for block in _iter_item_blocks(items)
    )


def _split_passages(length: int) -> Column:
    """Split ``text`` into ``length``-word passages with 50% overlap; empty if it fits in one."""

    def build_passages(words: Column) -> Column:
        last_start = F.size(words) - length
        starts = F.array_append(
            F.sequence(F.lit(0), last_start, F.lit(length // 2)), last_start
        )
        passages = F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(words, start + 1, length))
        )
        return F.when(last_start > 0, passages).otherwise(F.array())

    return let(split_words(text(), SEPARATORS), build_passages)


def _iter_item_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """Yield the distinct items in one or more blocks, collecting one partition at a time."""
    block, block_size = [], 0
    for item in sanitize_utf8(items).distinct().toLocalIterator():
        if block_size >= BENCHMARK_BLOCK_CHARS:
            yield block
            block, block_size = [], 0
        block.append(tuple(item))
        block_size += len(item.text) + ROW_BYTES
    yield block


def _search_item_block(
    texts: DataFrame, items: list[tuple[int | None, str]], error_percent: int
) -> DataFrame:
    """Broadcast one block of items, search ``texts`` for them and materialise the matches."""
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Batches) -> Batches:
        item_ids = pa.array(
            [item_id for item_id, _ in broadcast_items.value], pa.int64()
        )
        index = PieceIndex(
            [item_text for _, item_text in broadcast_items.value], error_percent
        )
        for block in split_batches(batches):
            if matches := list(index.search(block["text"].to_pylist())):
                match_arrays = Match(*map(pa.array, zip(*matches)))
                keys = block.select(KEY).take(match_arrays.text).columns
                spans = [
                    match_arrays.distance,
                    match_arrays.item_words,
                    match_arrays.start,
                    match_arrays.end,
                ]
                columns = [*keys, item_ids.take(match_arrays.item), *spans]
                yield pa.record_batch(columns, KEY + MATCH_COLUMNS)

    schema = ", ".join(f"{name} long" for name in KEY + MATCH_COLUMNS)
    matches_df = materialise_as_table(texts.mapInArrow(search_partition, schema))
    broadcast_items.unpersist()
    return matches_df
