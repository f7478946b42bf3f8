"""Vectorised word splitting and hashing for a batch of texts, with no Python object per word."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np

WHITE_SPACE = " \t\n\v\f\r"
# Odd multipliers for polynomial hashes modulo 2**64, and the constants of the SplitMix64 mixer.
CHARACTER_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95
MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
# Polynomial hashes collide on long, regularly patterned words, so long words use a cryptographic hash.
LONG_WORD_CHARS = 128

# Maps a character to its normalised form, or to "" if it is a word separator.
Fold = Callable[[str], str]


def as_written(character: str) -> str:
    """Treat ASCII whitespace as a separator and leave all other characters unchanged."""
    return "" if character in WHITE_SPACE else character


class Words:
    """The words of a batch of texts, stored in flat arrays.

    ``points`` holds the code points of all texts, each followed by a line feed, which ``normalise``
    must treat as a separator. Word ``i`` is ``points[starts[i]:ends[i]]`` with hash ``hashes[i]``.
    Text ``t`` starts at code point offset ``first_points[t]`` and word offset ``first_words[t]``.
    """

    def __init__(self, texts: Sequence[str], normalise: Fold = as_written) -> None:
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.int32
        )
        self.first_points = np.cumsum([0, *(len(text) + 1 for text in texts)])
        symbols = self.translated(
            lambda c: ord(normalise(c)) + 1 if normalise(c) else 0, np.uint64
        )
        boundaries = np.flatnonzero(np.diff(symbols != 0, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first_words = np.searchsorted(self.starts, self.first_points)

        is_long = self.ends - self.starts >= LONG_WORD_CHARS
        digests = b"".join(
            hashlib.blake2b(symbols[start:end], digest_size=8).digest()
            for start, end in zip(self.starts[is_long], self.ends[is_long])
        )
        # Dividing a word's position-weighted sum by its first weight makes it position-independent.
        weights = _powers(CHARACTER_BASE, len(symbols))
        symbols *= weights
        # weights[i] * weights[-1 - i] is constant, so one modular inverse yields all the others.
        inverse_product = np.uint64(pow(CHARACTER_BASE, -(len(symbols) + 1), 2**64))
        inverse_weights = weights[::-1][self.starts] * inverse_product
        self.hashes = mix_bits(np.add.reduceat(symbols, self.starts) * inverse_weights)
        self.hashes[is_long] = np.frombuffer(digests, np.uint64)

    def translated(self, encode_char: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through ``encode_char``, calling it once per distinct character."""
        counts = np.bincount(self.points)
        distinct_points = np.flatnonzero(counts)
        lookup_table = np.zeros(len(counts), dtype)
        lookup_table[distinct_points] = [
            encode_char(chr(point)) for point in distinct_points
        ]
        return lookup_table.take(self.points)

    def word_ranges(self) -> Iterator[tuple[int, int]]:
        """Return the half-open range of word indices for each text."""
        return pairwise(self.first_words.tolist())


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection where each input bit affects all output bits."""
    for shift, factor in MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of ``ngram_size`` consecutive word hashes, in order."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        ngrams = ngrams * np.uint64(WORD_BASE) + hashes[offset : offset + count]
    return mix_bits(ngrams)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
