"""Language-agnostic text statistics used as features for the quality classifier."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from hcplens.llm.words import Words, ngram_hashes

CHARACTER_KINDS = (
    "small",
    "capital",
    "digit",
    "space",
    "line_feed",
    "pause",
    "shout",
    "symbol",
)
STATISTICS = (
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "log_words",
    "log_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "log_words_per_line",
    "repeated_line_share",
)
SHORT_WORD_LENGTH = 3


def compute_text_statistics(texts: Sequence[str]) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. Texts with no words get all zeros."""
    words = Words(texts)
    char_kinds = words.translated(
        lambda c: CHARACTER_KINDS.index(_classify_character(c)), np.intp
    )
    word_lengths = words.ends - words.starts
    trigrams = ngram_hashes(words.hashes, 3)

    features = np.zeros((len(texts), len(STATISTICS)))
    rows_with_ranges = zip(
        features, texts, words.word_ranges(), pairwise(words.first_points)
    )
    for row, text, (start, end), (char_start, next_char_start) in rows_with_ranges:
        n_words = end - start
        if not n_words:
            continue
        char_counts = np.bincount(
            char_kinds[char_start : next_char_start - 1], None, len(CHARACTER_KINDS)
        )
        word_counts = np.unique(words.hashes[start:end], return_counts=True)[1]
        sorted_trigrams = np.sort(trigrams[start : max(end - 2, start)])
        lines = [line for line in text.split("\n") if line.strip()] or [text]
        row[:] = (
            # The square root spreads out small proportions, where most of the variation is.
            *np.sqrt(char_counts / len(text)),
            math.log1p(n_words),
            math.log(word_lengths[start:end].sum() / n_words),
            np.count_nonzero(word_lengths[start:end] <= SHORT_WORD_LENGTH) / n_words,
            len(word_counts) / n_words,
            word_counts.max() / n_words,
            np.count_nonzero(sorted_trigrams[1:] == sorted_trigrams[:-1]) / n_words,
            math.log1p(n_words / len(lines)),
            1 - len(set(lines)) / len(lines),
        )
    return features


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "capital" if category == "Lu" else "small"
    if category[0] == "N":
        return "digit"
    if character.isspace():
        return "line_feed" if character == "\n" else "space"
    if character in ".,;:。，、":
        return "pause"
    return "shout" if character in "!?" else "symbol"
