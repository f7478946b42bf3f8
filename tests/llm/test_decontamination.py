"""Test benchmark matching against a dynamic programming edit distance reference."""

import random
import sys

from hypothesis import given, settings
from hypothesis import strategies as st

from hcplens.llm import decontamination
from hcplens.llm.decontamination import drop_contaminated, find_contamination
from hcplens.llm.edit_search import PieceIndex, alphanumeric, find_best_match_end
from hcplens.llm.queries import contamination_report
from hcplens.sources.tables import create_small_dataframe
from tests.llm.corpus import documents, edge_case_rows, padded, generate_text, read_rows
from tests.support import assert_same_rows, rows_of

BENCHMARK_SCHEMA = "item_id long, text string"
WORDS = st.lists(st.sampled_from("abcd"), max_size=80)


def edit_distances_by_end(pattern, text, free_start=True):
    row = [0] * (len(text) + 1) if free_start else list(range(len(text) + 1))
    for length, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [length]
        for end, word in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[end + 1] + 1,
                    prev_row[end] + (pattern_word != word),
                )
            )
    return row


@given(WORDS.filter(len), WORDS)
@settings(deadline=None)
def test_bit_parallel_distance_matches_reference(pattern, text):
    distances = edit_distances_by_end(pattern, text)
    assert find_best_match_end(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@given(
    st.lists(WORDS, max_size=4),
    st.lists(WORDS, max_size=4),
    st.sampled_from([0, 25, 60]),
)
@settings(deadline=None, max_examples=200)
def test_piece_index_finds_exactly_the_matches_within_edit_budget(
    items, texts, percent
):
    expected = {
        (text_idx, item_idx): distance
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if item
        and (distance := min(edit_distances_by_end(item, text)))
        <= len(item) * percent // 100
    }
    index = PieceIndex([" ".join(item) for item in items], percent)
    matches = list(index.search([" ".join(text) for text in texts]))
    assert {(match.text, match.item): match.distance for match in matches} == expected
    for match in matches:
        span = " ".join(texts[match.text])[match.start : match.end].split()
        assert (
            edit_distances_by_end(items[match.item], span, free_start=False)[-1]
            == match.distance
        )


def test_case_folding_preserves_word_boundaries():
    foldable_chars = (
        c for c in map(chr, range(sys.maxunicode + 1)) if c.casefold() != c
    )
    for character in foldable_chars:
        assert (
            len({bool(alphanumeric(c)) for c in character + character.casefold()}) == 1
        )


def test_finds_items_within_edit_budget_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_CHARS", 200)
    item = [f"straße{i}" for i in range(20)]
    other = generate_text(random.Random(2), 15)

    def with_edits(count):
        return " ".join(
            "x" if n % 3 == 1 and n < 3 * count else w for n, w in enumerate(item)
        )

    uppercased = "!!\n".join(item).upper()
    texts = [
        f"😀 ßß {uppercased}!! end",
        with_edits(5),
        with_edits(6),
        f"{other}. {other}",
    ]
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (None, other),
        (3, None),
        (4, "?!"),
    ]
    benchmark = create_small_dataframe(spark, items, BENCHMARK_SCHEMA)
    actual = find_contamination(
        documents(spark, list(enumerate(texts))), benchmark
    ).collect()
    assert {row.doc_id: list(map(tuple, row.matches)) for row in actual} == {
        0: [(1, 0, 20, 5, 5 + len(uppercased))],
        1: [(1, 5, 20, 0, len(texts[1]))],
        2: [],
        3: [(None, 0, 15, 0, len(other))],
    }


def test_finds_excerpt_of_long_item_at_any_offset(spark):
    item = [f"word{i}" for i in range(333)]
    excerpts = [item[start : start + 100] for start in range(234)]
    # Neither should match: one has every other word replaced, and the other is too short.
    negatives = [[word if n % 2 else "x" for n, word in enumerate(item)], item[100:174]]
    texts = [
        f"Before: {', '.join(words)}. After." for words in [item, *excerpts, *negatives]
    ]
    benchmark = create_small_dataframe(spark, [(1, "-".join(item))], BENCHMARK_SCHEMA)
    actual = dict(
        find_contamination(
            documents(spark, list(enumerate(texts))), benchmark
        ).collect()
    )
    assert [bool(actual[n]) for n in range(len(texts))] == [True] * 235 + [False] * 2
    assert {(match.item_words, match.distance) for match in actual[0]} == {
        (333, 0),
        (100, 0),
    }


def test_edge_case_rows_are_keyed_by_id_and_text(spark, odd_docs):
    rows = edge_case_rows()
    leaked = [rows[4], rows[6], rows[8], rows[12]]
    benchmark = create_small_dataframe(
        spark, [(n, row[1][-200:]) for n, row in enumerate(leaked)], BENCHMARK_SCHEMA
    )
    actual = find_contamination(odd_docs, benchmark).selectExpr(
        "doc_id", "size(matches)"
    )
    assert_same_rows(rows_of(actual), [(row[0], int(row in leaked)) for row in rows])
    clean_docs = drop_contaminated(odd_docs, benchmark)
    assert clean_docs.columns == odd_docs.columns
    assert_same_rows(
        rows_of(clean_docs), padded(row for row in rows if row not in leaked)
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert drop_contaminated(
        odd_docs, create_small_dataframe(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(edge_case_rows())
    assert (
        find_contamination(
            no_docs, create_small_dataframe(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_report_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [text.casefold() for (text,) in read_rows(medium_dir, "benchmark", "text")]
    texts = read_rows(medium_dir, "documents", "doc_id", "text")
    exact_match_ids = {
        doc_id
        for doc_id, text in texts
        if any(item in text.casefold() for item in items)
    }
    report = contamination_report(spark, medium_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert len(report) == len(texts)
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
