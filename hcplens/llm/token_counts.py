"""Exact token counts, updated incrementally as a corpus is edited.

`build_trees` tokenizes each text once and builds a segment tree for it. Store that table; when a
cleaning step later edits some texts, `apply_edits` re-encodes only the segments around the edits.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hcplens.llm.batches import Batches, split_batches, map_texts
from hcplens.llm.documents import doc_id, text
from hcplens.llm.segment_tree import Edit, SegmentTree, patch_text
from hcplens.operators.joins import lookup_join, split_by_bitmap_filter

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TREE_COLUMNS = ["doc_id", "text", "n_tokens", "char_sums", "token_sums"]
EDIT_METRIC_COLUMNS = ["n_edits", "n_skipped_edits", "chars_encoded"]


class Tokenizer:
    """A byte-level BPE tokenizer loaded from a ranks file, for use on executors.

    The default file is read from the directory in the ``TOKENIZER_DIR`` environment variable. The
    file is broadcast, so only the driver needs it. Special tokens are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._lines = spark.sparkContext.broadcast(vocab_path.read_bytes())
        self._encoding = None

    def __getstate__(self) -> dict:
        return {**vars(self), "_encoding": None}

    def count(self, segment: str) -> int:
        """Return the number of tokens in a string."""
        if self._encoding is None:
            entries = map(bytes.split, self._lines.value.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            self._encoding = tiktoken.Encoding(
                "ranks",
                pat_str=PRE_TOKEN_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        return len(self._encoding.encode_ordinary(segment))


def build_trees(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and the segment tree sums for each row of ``docs``.

    A null text is replaced with an empty string, which has zero tokens.
    """

    def encode_texts(texts: list[str]) -> list[tuple]:
        trees = [SegmentTree.of_text(doc_text, tokenizer.count) for doc_text in texts]
        return list(
            zip(*((tree.total_tokens, tree.chars, tree.tokens) for tree in trees))
        )

    schema = "n_tokens long, char_sums array<int>, token_sums array<int>"
    return map_texts(
        docs.select(doc_id(), text().alias("text")),
        encode_texts,
        schema,
        keep_text=True,
    )


def apply_edits(trees: DataFrame, edits: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply ``edits`` to a stored ``trees`` table. The result can be stored and edited again.

    ``edits`` has ``doc_id``, ``start``, an exclusive ``end`` and ``replacement`` (null deletes).
    Offsets are in code points of the stored text. The result adds ``tokens_before`` and the metrics
    ``n_edits``, ``n_skipped_edits`` and ``chars_encoded``. Unedited documents are not shuffled.

    Edits with a null id, null offset or unknown id are ignored. Edits with the same start are
    deduplicated, keeping the longest span and breaking ties by greatest replacement. An edit is
    skipped if it is out of bounds or overlaps an earlier one. Rows with the same id all receive
    that id's edits.
    """
    edits_by_doc = _group_edits(edits)
    stored = trees.select(*TREE_COLUMNS, F.col("n_tokens").alias("tokens_before"))
    candidates, unedited = split_by_bitmap_filter(stored, edits_by_doc, ["doc_id"])
    unedited = unedited.withColumns(
        {name: F.lit(0).cast("long") for name in EDIT_METRIC_COLUMNS}
    )
    schema = to_arrow_schema(unedited.schema)

    def update_row(row: dict) -> dict:
        requested_edits = [Edit(**edit) for edit in row["edits"] or []]
        valid_edits = _filter_valid_edits(requested_edits, len(row["text"]))
        tree = SegmentTree(row["char_sums"], row["token_sums"])
        chars_encoded = tree.apply(row["text"], valid_edits, tokenizer.count)
        return row | {
            "text": patch_text(row["text"], valid_edits),
            "n_tokens": tree.total_tokens,
            "char_sums": tree.chars,
            "token_sums": tree.tokens,
            "n_edits": len(valid_edits),
            "n_skipped_edits": len(requested_edits) - len(valid_edits),
            "chars_encoded": chars_encoded,
        }

    def update_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [update_row(row) for row in batch.to_pylist()], schema
            )

    with_edits = lookup_join(candidates, edits_by_doc, ["doc_id"], "left")
    return unedited.union(with_edits.mapInArrow(update_batches, unedited.schema))


def _group_edits(edits: DataFrame) -> DataFrame:
    """Collect sorted ``edits`` per document. Keeping one per start bounds the list by text length."""
    change = F.struct(
        F.col("end").cast("long").alias("end"),
        F.make_valid_utf8(F.coalesce("replacement", F.lit(""))).alias("replacement"),
    )
    return (
        edits.dropna(subset=["doc_id", "start", "end"])
        .groupBy(doc_id(), F.col("start").cast("long").alias("start"))
        .agg(F.max(change).alias("change"))
        .select(
            "doc_id",
            F.struct("start", "change.end", "change.replacement").alias("edit"),
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("edit")).alias("edits"))
    )


def _filter_valid_edits(edits: Iterable[Edit], text_length: int) -> list[Edit]:
    valid_edits, previous_end = [], 0
    for edit in edits:
        if previous_end <= edit.start <= edit.end <= text_length:
            valid_edits.append(edit)
            previous_end = edit.end
    return valid_edits
