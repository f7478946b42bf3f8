"""Approximate multi-pattern text search using word-level edit distance.

An item that allows k edits is split into k + 1 pieces, so by the pigeonhole principle every match
contains at least one piece verbatim. The window around each exact piece hit is verified with the
bit-parallel algorithm of Myers (1999).
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from hcplens.llm.words import Words, ngram_hashes


class Match(NamedTuple):
    """An item's best match in a text. ``text`` and ``item`` are indices; the span is in code points."""

    text: int
    item: int
    distance: int
    item_words: int
    start: int
    end: int


def alphanumeric(character: str) -> str:
    """Return ``character`` if it is a letter, digit or combining mark, else an empty string."""
    return character if unicodedata.category(character)[0] in "LNM" else ""


def find_best_match_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a span of ``text``, and its earliest end."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)

    # Encode one column of the distance matrix as bit vectors of its +1 and -1 vertical deltas.
    vert_pos, vert_neg = full_mask, 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class PieceIndex:
    """Inverted index of item pieces, allowing edits to ``error_percent`` of each item's words."""

    def __init__(self, items: Sequence[str], error_percent: int) -> None:
        words = _tokenize_casefolded(items)
        self._items = [words.hashes[start:end] for start, end in words.word_ranges()]
        self._budgets = [len(item) * error_percent // 100 for item in self._items]
        postings_by_width = defaultdict(lambda: defaultdict(list))
        ngrams = {}
        for item_idx, (start, end) in enumerate(words.word_ranges()):
            n_pieces = self._budgets[item_idx] + 1
            boundaries = sorted(
                {(end - start) * i // n_pieces for i in range(n_pieces + 1)}
            )
            for offset, next_offset in pairwise(boundaries):
                width = next_offset - offset
                if width not in ngrams:
                    ngrams[width] = ngram_hashes(words.hashes, width)
                postings_by_width[width][int(ngrams[width][start + offset])].append(
                    (item_idx, offset)
                )
        self._pieces = [
            (
                width,
                pd.Index(np.array(list(postings), np.uint64)),
                list(postings.values()),
            )
            for width, postings in postings_by_width.items()
        ]

    def search(self, texts: Sequence[str]) -> Iterator[Match]:
        """Yield the best match of each item in each text that contains it. Ties go to the first."""
        words = _tokenize_casefolded(texts)
        for text_idx, diagonals_by_item in self._piece_hits(words).items():
            word_hashes = words.hashes[
                words.first_words[text_idx] : words.first_words[text_idx + 1]
            ]
            matches = {
                item_idx: self._verify(item_idx, word_hashes, diagonals)
                for item_idx, diagonals in diagonals_by_item.items()
            }
            if any(matches.values()):
                # Use the original offsets: case folding can change word lengths, but not word count.
                original_words = Words([texts[text_idx]], alphanumeric)
                for item_idx in filter(matches.get, matches):
                    distance, start, end = matches[item_idx]
                    span = int(original_words.starts[start]), int(
                        original_words.ends[end - 1]
                    )
                    yield Match(
                        text_idx, item_idx, distance, len(self._items[item_idx]), *span
                    )

    def _piece_hits(self, words: Words) -> dict[int, dict[int, set[int]]]:
        """Return the start word offsets (diagonals) implied by exact piece hits, by text and item."""
        hits = defaultdict(lambda: defaultdict(set))
        for width, piece_hashes, postings in self._pieces:
            piece_indices = piece_hashes.get_indexer(ngram_hashes(words.hashes, width))
            positions = np.flatnonzero(piece_indices >= 0)
            text_indices = np.searchsorted(words.first_words, positions, "right") - 1
            hit_rows = np.column_stack(
                [
                    text_indices,
                    positions - words.first_words[text_indices],
                    piece_indices[positions],
                ]
            )
            for text_idx, position, piece_idx in hit_rows.tolist():
                for item_idx, offset in postings[piece_idx]:
                    hits[text_idx][item_idx].add(position - offset)
        return hits

    def _verify(
        self, item_idx: int, word_hashes: np.ndarray, diagonals: set[int]
    ) -> tuple[int, int, int] | None:
        """Return the minimum distance near ``diagonals`` and its word range, or None if over budget."""
        pattern = self._items[item_idx].tolist()
        max_edits = self._budgets[item_idx]
        windows = []
        for diagonal in sorted(diagonals):
            start = max(diagonal - max_edits, 0)
            end = diagonal + len(pattern) + max_edits
            if windows and start <= windows[-1][1]:
                start = windows.pop()[0]
            windows.append((start, end))

        pattern_words, best = set(pattern), None
        for start, end in windows:
            window = word_hashes[start:end].tolist()
            if sum(map(pattern_words.__contains__, window)) < len(pattern) - max_edits:
                continue
            distance, match_end = find_best_match_end(pattern, window)
            if distance <= max_edits:
                _, length = find_best_match_end(pattern[::-1], window[:match_end][::-1])
                best = (distance, start + match_end - length, start + match_end)
                max_edits = distance - 1
        return best


def _tokenize_casefolded(texts: Sequence[str]) -> Words:
    return Words([text.casefold() for text in texts], alphanumeric)
