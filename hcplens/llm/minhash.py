"""MinHash signatures of word shingles and executor-side similarity checks."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from hcplens.llm.words import Words, as_written, ngram_hashes, mix_bits

# Each signature entry packs a (coordinate, value) pair into a long, coordinate in the low bits.
COORDINATE_BITS = 9
MAX_COORDINATES = 2**COORDINATE_BITS


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and recall settings for near-duplicate detection.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text's shingle set contains its
    distinct n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two texts
    are near-duplicates if their Jaccard similarity is at least ``percent`` / 100. The false
    negative rate is at most ``miss_rate`` at that threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be in 1..100"
            )
        if self.coordinates > MAX_COORDINATES or self.min_collisions < 1:
            raise ValueError(
                f"take enough coordinates for the miss rate, up to {MAX_COORDINATES}"
            )

    @cached_property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates for a candidate pair."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            miss_prob <= self.miss_rate for miss_prob in accumulate(binomial_pmf)
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact, unhashed shingle set of a UTF-8 text."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(zip(*(words[offset:] for offset in range(width))))

    def matching(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return a mask of ``others`` that match ``signature`` in enough coordinates."""
        return (others == signature).sum(axis=1) >= self.min_collisions

    def spanning_links(
        self,
        texts: Sequence[bytes],
        signatures: np.ndarray,
        labels: np.ndarray,
        is_probe: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of the near-duplicate edges from probe to non-probe texts.

        Texts with equal ``labels`` are already in the same component and are not compared.
        """
        vocab = {}
        shingle_ids = [
            [vocab.setdefault(shingle, len(vocab)) for shingle in self.shingles(t)]
            for t in texts
        ]
        members = np.flatnonzero(~is_probe)
        labels = labels.copy()
        sizes = np.array([len(shingle_ids[member]) for member in members])
        member_shingle_ids = np.concatenate([shingle_ids[member] for member in members])
        member_signatures = signatures[members]
        offsets = np.cumsum(sizes) - sizes

        for probe in np.flatnonzero(is_probe):
            in_other_component = labels[members] != labels[probe]
            is_candidate = in_other_component & self.matching(
                signatures[probe], member_signatures
            )
            if not is_candidate.any():
                continue
            in_probe = np.zeros(len(vocab), bool)
            in_probe[shingle_ids[probe]] = True
            overlap = np.add.reduceat(
                in_probe[member_shingle_ids], offsets, dtype=np.int64
            )
            is_similar = 100 * overlap >= self.percent * (
                len(shingle_ids[probe]) + sizes - overlap
            )
            matches = members[is_candidate & is_similar]
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            labels[np.isin(labels, matched_labels)] = labels[probe]
            yield from ((probe, member) for member in matches[first_indices])

    def sign(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, list[bytes | None], np.ndarray]:
        """Return each shingle set's size, 128-bit digest (None if empty) and MinHash signature."""
        shingle_sets = self._hashed_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        digests = [
            hashlib.sha256(hashes).digest()[:16] if len(hashes) else None
            for hashes in shingle_sets
        ]

        shingles = np.concatenate(shingle_sets)
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        # Multiplying by an odd number permutes the hashes, so each minimum identifies one shingle.
        multipliers = mix_bits(coordinates + np.uint64(1)) | np.uint64(1)
        min_hashes = np.array(
            [np.minimum.reduceat(shingles * m, offsets) for m in multipliers]
        )
        signatures = np.zeros((len(shingle_sets), self.coordinates), np.uint64)
        signatures[sizes > 0] = min_hashes.T << np.uint64(COORDINATE_BITS) | coordinates
        return sizes, digests, signatures.view(np.int64)

    def _hashed_sets(self, texts: Sequence[str]) -> list[np.ndarray]:
        words = Words(texts, lambda c: c.lower() if "A" <= c <= "Z" else as_written(c))
        ngrams = ngram_hashes(words.hashes, self.shingle_words)
        shingle_sets = []
        for start, end in words.word_ranges():
            if end - start < self.shingle_words:
                shingle_sets.append(
                    ngram_hashes(words.hashes[start:end], max(end - start, 1))
                )
            else:
                hashes = np.sort(ngrams[start : end - self.shingle_words + 1])
                shingle_sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        return shingle_sets
