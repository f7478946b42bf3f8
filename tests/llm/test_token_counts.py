"""Test that incrementally updated token counts match a full re-encoding of the edited text."""

import os

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from hcplens.llm import segment_tree
from hcplens.llm.segment_tree import Edit, SegmentTree, patch_text
from hcplens.llm.token_counts import Tokenizer, apply_edits, build_trees
from hcplens.sources.tables import create_small_dataframe
from hcplens.workspace import materialise_as_table
from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_same_rows, rows_of

EDITS_SCHEMA = "doc_id long, start long, end long, replacement string"
TEXT_FRAGMENTS = [
    "the",
    "é",
    "日本",
    "😀",
    "42",
    "'",
    "s",
    "ll",
    " ",
    "  ",
    "\n",
    "\x1c",
    " ",
    ".",
    "，",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


@pytest.fixture(scope="module")
def true_count():
    """Return a reference token counter that encodes full texts with the same vocabulary in another library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@given(text=TEXT, data=st.data())
@settings(deadline=None, max_examples=300)
def test_segment_tree_counts_are_exact_after_arbitrary_edits(
    tokenizer, true_count, text, data
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(segment_tree, "LEAF_CHARS", 3)
        tree = SegmentTree.of_text(text, tokenizer.count)
        for _ in range(4):
            offsets = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=6)))
            edits = [
                Edit(start, end, data.draw(TEXT))
                for start, end in zip(offsets[::2], offsets[1::2])
            ]
            tree.apply(text, edits, tokenizer.count)
            text = patch_text(text, edits)
            assert (tree.chars[1], tree.total_tokens) == (len(text), true_count(text))


def test_counts_tokens_for_each_edge_case_row(odd_docs, tokenizer, true_count):
    actual_df = build_trees(odd_docs, tokenizer).select("doc_id", "n_tokens")
    assert_same_rows(
        rows_of(actual_df), [(row[0], true_count(row[1])) for row in edge_case_rows()]
    )


def test_edit_reencodes_only_nearby_text(spark, odd_docs, tokenizer, true_count):
    trees_df = materialise_as_table(build_trees(odd_docs, tokenizer))
    edits_df = create_small_dataframe(
        spark, [(7, 300_000, 300_004, "<|endoftext|>"), (5, 0, 1, "A")], EDITS_SCHEMA
    )
    for _ in range(2):
        trees_df = materialise_as_table(apply_edits(trees_df, edits_df, tokenizer))
    rows = trees_df.collect()
    assert len(rows) == len(edge_case_rows())
    assert all(row.n_tokens == true_count(row.text) for row in rows)
    assert sorted(row.doc_id for row in rows if row.chars_encoded) == [5, 5, 7]
    assert max(row.chars_encoded for row in rows) < 3 * segment_tree.LEAF_CHARS


def test_handles_duplicate_overlapping_and_invalid_edits(spark, tokenizer, true_count):
    docs_df = documents(
        spark, [(1, "one two three"), (2, None), (3, "gone"), (None, "same")]
    )
    edits = [
        *[(1, 0, 3, "1")] * 2,
        (1, 0, 2, "shorter"),
        (1, 2, 5, "overlaps"),
        (1, 13, 13, "!"),
        (1, 14, 20, "outside"),
        (1, 9, 8, "backwards"),
        (1, None, 5, "no place"),
        (2, 0, 0, "new text"),
        (3, 0, 4, None),
        (None, 0, 1, "no id"),
        (99, 0, 1, "unknown"),
    ]
    edited_df = apply_edits(
        build_trees(docs_df, tokenizer),
        create_small_dataframe(spark, edits, EDITS_SCHEMA),
        tokenizer,
    )
    actual_df = edited_df.select(
        "doc_id", "text", "n_edits", "n_skipped_edits", "n_tokens"
    )
    expected = [(1, "1 two three!", 2, 3), (2, "new text", 1, 0), (3, "", 1, 0)]
    expected += [(None, "same", 0, 0)]
    assert_same_rows(
        rows_of(actual_df), [(*row, true_count(row[1])) for row in expected]
    )


def test_no_documents_and_no_edits(spark, no_docs, tokenizer):
    edits_df = create_small_dataframe(spark, [], EDITS_SCHEMA)
    assert (
        apply_edits(build_trees(no_docs, tokenizer), edits_df, tokenizer).collect()
        == []
    )
