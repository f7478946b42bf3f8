"""A small neural network that predicts a masked word from its left and right context.

The context embeddings feed one hidden layer. A full-vocabulary softmax would be too slow, so the
output is a two-level hierarchical softmax (Goodman, "Classes for Fast Maximum Entropy Training",
2001): the network predicts a class, then a leaf (cell) in that class. Frequent words have their own
leaf, and words that share a leaf split its probability in proportion to their counts. Corpus
frequencies are a fixed prior at both levels, so the untrained network is exactly the unigram model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from hcplens.llm.words import Words

CONTEXT_RADIUS = 2
CONTEXT_OFFSETS = [
    offset for offset in range(2 * CONTEXT_RADIUS + 1) if offset != CONTEXT_RADIUS
]
BRANCHES = 32
ROOT = BRANCHES
# Embedding table layout: most frequent words, other words bucketed by last character, then padding.
WORD_EMBEDDING_ROWS = 2048
SUFFIX_EMBEDDING_ROWS = 256
PADDING_INDEX = WORD_EMBEDDING_ROWS + SUFFIX_EMBEDDING_ROWS
EMBEDDING_DIM = 16
HIDDEN_DIM = 32
LAYER_SHAPES = {
    "embeddings": (PADDING_INDEX + 1, EMBEDDING_DIM),
    "context": (len(CONTEXT_OFFSETS) * EMBEDDING_DIM, HIDDEN_DIM),
    "node_biases": (BRANCHES + 1, HIDDEN_DIM),
    "outputs": (2, HIDDEN_DIM, BRANCHES),
}
N_WEIGHTS = sum(map(math.prod, LAYER_SHAPES.values()))

SEQUENCE_LENGTH = 32
BATCH_SIZE = 64
# For each position, the indices of its context words in a sequence's embedding rows.
CONTEXT_INDICES = np.add.outer(np.arange(SEQUENCE_LENGTH), CONTEXT_OFFSETS)
LEARNING_RATE = 0.1
# Clipping the output weights bounds the logits, so their exponentials cannot overflow.
MAX_OUTPUT_WEIGHT = 1.0


class PackedSequences(NamedTuple):
    """Texts packed into sequences of `SEQUENCE_LENGTH` positions, with padding between texts.

    ``rows`` holds embedding indices, with `CONTEXT_RADIUS` extra positions at each end. ``ranks``
    holds the target word at each position and ``texts`` its text index; both are -1 for padding.
    """

    rows: np.ndarray
    ranks: np.ndarray
    texts: np.ndarray

    def steps(self, order: np.ndarray) -> Iterator[PackedSequences]:
        """Yield minibatches of sequences in the given order."""
        for start in range(0, len(order), BATCH_SIZE):
            yield PackedSequences(
                *(array[order[start : start + BATCH_SIZE]] for array in self)
            )


class Tokens(NamedTuple):
    """The words of ``n_texts`` texts, each with its hash, rank, embedding index and text index."""

    hashes: np.ndarray
    ranks: np.ndarray
    rows: np.ndarray
    owners: np.ndarray
    n_texts: int

    def runs(self) -> PackedSequences:
        """Pack into sequences where each word is a target once and context never crosses texts."""
        positions = np.arange(len(self.owners)) + CONTEXT_RADIUS * self.owners
        length = (
            (len(self.owners) + CONTEXT_RADIUS * self.n_texts) // SEQUENCE_LENGTH + 1
        ) * SEQUENCE_LENGTH
        padded_rows = np.full(length + 2 * CONTEXT_RADIUS, PADDING_INDEX)
        padded_rows[positions + CONTEXT_RADIUS] = self.rows
        ranks, text_ids = targets = np.full((2, length), -1)
        ranks[positions], text_ids[positions] = self.ranks, self.owners
        windows = sliding_window_view(
            padded_rows, SEQUENCE_LENGTH + 2 * CONTEXT_RADIUS
        )[::SEQUENCE_LENGTH]
        return PackedSequences(windows, *targets.reshape(2, -1, SEQUENCE_LENGTH))


class Vocabulary:
    """Known words in descending frequency order, mapped to hierarchical softmax leaves.

    ``counts`` has one extra entry: the total for the ``n_rare_words`` out-of-vocabulary (OOV) words.
    Each OOV word gets an equal share of their leaf; `rare_uses` lists them so that callers can
    apply their actual counts.
    """

    def __init__(
        self, hashes: np.ndarray, counts: np.ndarray, n_rare_words: int
    ) -> None:
        self._known = pd.Index(hashes)
        counts = np.maximum(counts, 1).astype(np.float64)
        self.cells = np.full(len(counts), (BRANCHES - 1) * BRANCHES)
        for branch, (branch_start, branch_end) in enumerate(
            _split_by_equal_mass(counts[:-1], BRANCHES - 1)
        ):
            for leaf, (start, end) in enumerate(
                _split_by_equal_mass(counts[branch_start:branch_end], BRANCHES)
            ):
                self.cells[branch_start + start : branch_start + end] = (
                    branch * BRANCHES + leaf
                )

        masses = np.bincount(self.cells, counts, BRANCHES**2)
        self.log_share_of_cell = np.log(counts / masses[self.cells])
        self.log_share_of_cell[-1] -= math.log(max(n_rare_words, 1))
        masses = masses.reshape(BRANCHES, BRANCHES)
        masses = np.vstack([masses, masses.sum(axis=1)])
        self.priors = (
            masses / np.maximum(masses.sum(axis=1, keepdims=True), 1)
        ).astype(np.float32)
        self.has_choice = np.count_nonzero(masses, axis=1) > 1

    def tokens(self, texts: Sequence[str]) -> Tokens:
        """Split the texts into words and look them up in the vocabulary."""
        words = Words(texts)
        ranks = self._known.get_indexer(words.hashes)
        suffix_rows = (
            WORD_EMBEDDING_ROWS + words.points[words.ends - 1] % SUFFIX_EMBEDDING_ROWS
        )
        rows = np.where(
            (ranks >= 0) & (ranks < WORD_EMBEDDING_ROWS), ranks, suffix_rows
        )
        ranks[ranks < 0] = len(self._known)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(words.first_words))
        return Tokens(words.hashes, ranks, rows, text_ids, len(texts))

    def runs(self, texts: Sequence[str]) -> PackedSequences:
        """Tokenize the texts and pack them into sequences with `Tokens.runs`."""
        return self.tokens(texts).runs()

    def rare_uses(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count each text's distinct OOV words; return per-text offsets, word hashes and counts."""
        oov_indices = np.flatnonzero(tokens.ranks == len(self._known))
        codes, hashes = pd.factorize(tokens.hashes[oov_indices])
        pairs, counts = np.unique(
            tokens.owners[oov_indices] * len(hashes) + codes, return_counts=True
        )
        text_ids, codes = np.divmod(pairs, len(hashes))
        return (
            np.searchsorted(text_ids, np.arange(tokens.n_texts + 1)),
            hashes[codes],
            counts,
        )


class OutputLevel(NamedTuple):
    """The activations and targets of one hierarchical softmax level for a minibatch.

    ``node`` covers the whole minibatch; the other fields cover only ``places``, the positions that
    need a softmax at this level. The probabilities are ``odds / total``, and ``picks`` holds the
    target indices into the flattened ``odds``.
    """

    node: np.ndarray
    places: np.ndarray | slice
    picks: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    total: np.ndarray

    def everywhere(self, values: np.ndarray) -> np.ndarray:
        """Scatter ``values`` to ``places``, filling the rest of the minibatch with zeros."""
        if len(values) == len(self.node):
            return values
        scattered = np.zeros((len(self.node), values.shape[1]), values.dtype)
        scattered[self.places] = values
        return scattered


class WindowNetwork:
    """The masked-word model. ``state`` holds the weights, then Adagrad's squared-gradient sums."""

    def __init__(self, vocabulary: Vocabulary, state: np.ndarray) -> None:
        self.vocabulary = vocabulary
        self.state = state.astype(np.float32)
        self._flat_weights, self._squares = self.state.reshape(2, N_WEIGHTS)
        self._weights = _unflatten_layers(self._flat_weights)
        self._embedding_entries = _unflatten_layers(np.arange(N_WEIGHTS))["embeddings"]

    def log_likelihoods(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and the sum of its words' conditional log-probabilities."""
        return self._log_likelihoods(self.vocabulary.tokens(texts))

    def scores(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return `log_likelihoods` followed by `Vocabulary.rare_uses`, tokenizing only once."""
        tokens = self.vocabulary.tokens(texts)
        return *self._log_likelihoods(tokens), *self.vocabulary.rare_uses(tokens)

    def learn(self, texts: Sequence[str], rng: np.random.Generator) -> int:
        """Train on the texts for one epoch with Adagrad and return the number of words."""
        sequences = self.vocabulary.runs(texts)
        output_weights = self._weights["outputs"]
        for batch in sequences.steps(rng.permutation(len(sequences.rows))):
            gradient = self.gradient(batch)
            self._squares += gradient * gradient
            self._flat_weights -= LEARNING_RATE * gradient / np.sqrt(self._squares)
            output_weights.clip(
                -MAX_OUTPUT_WEIGHT, MAX_OUTPUT_WEIGHT, out=output_weights
            )
        return np.count_nonzero(sequences.ranks >= 0)

    def gradient(self, batch: PackedSequences) -> np.ndarray:
        """Return the gradient of the batch's negative log-likelihood, laid out like the weights."""
        flat_grad = np.zeros(N_WEIGHTS, np.float32)
        layer_grads = _unflatten_layers(flat_grad)
        context, levels = self._forward(batch)
        padding = np.flatnonzero(batch.ranks < 0)
        one_hot = np.eye(BRANCHES + 1, dtype=np.float32)

        input_grad = 0
        for depth, level in enumerate(levels):
            logit_grad = np.divide(level.odds, level.total, out=level.odds)
            logit_grad.ravel()[level.picks] -= 1
            hidden = level.everywhere(level.hidden)
            logit_grad = level.everywhere(logit_grad)
            logit_grad[padding] = 0
            layer_grads["outputs"][depth] = hidden.T @ logit_grad
            hidden_grad = logit_grad @ self._weights["outputs"][depth].T
            hidden_grad *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
            layer_grads["node_biases"] += (
                one_hot.take(level.node, axis=0).T @ hidden_grad
            )
            input_grad += hidden_grad
        layer_grads["context"][:] = context.T @ input_grad

        position_grad = np.zeros((*batch.rows.shape, EMBEDDING_DIM), np.float32)
        for offset, weights in zip(
            CONTEXT_OFFSETS, np.split(self._weights["context"], len(CONTEXT_OFFSETS))
        ):
            neighbour_grad = (input_grad @ weights.T).reshape(
                -1, SEQUENCE_LENGTH, EMBEDDING_DIM
            )
            position_grad[:, offset : offset + SEQUENCE_LENGTH] += neighbour_grad
        weight_indices = self._embedding_entries.take(batch.rows, axis=0)
        np.add.at(
            layer_grads["embeddings"].ravel(),
            weight_indices.ravel(),
            position_grad.ravel(),
        )
        return flat_grad

    def _log_likelihoods(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        sequences = tokens.runs()
        log_probs = []
        for batch in sequences.steps(np.arange(len(sequences.rows))):
            batch_log_probs = self.vocabulary.log_share_of_cell[batch.ranks.ravel()]
            for level in self._forward(batch)[1]:
                batch_log_probs[level.places] += np.log(
                    level.odds.take(level.picks) / level.total[:, 0]
                )
            log_probs.append(batch_log_probs)
        log_probs = np.concatenate(log_probs)[sequences.texts.ravel() >= 0]
        text_ids, n_texts = tokens.owners, tokens.n_texts
        return np.bincount(text_ids, None, n_texts), np.bincount(
            text_ids, log_probs, n_texts
        )

    def _forward(self, batch: PackedSequences) -> tuple[np.ndarray, list[OutputLevel]]:
        context_rows = batch.rows.take(CONTEXT_INDICES, axis=1)
        context = (
            self._weights["embeddings"]
            .take(context_rows, axis=0)
            .reshape(batch.ranks.size, -1)
        )
        projected = context @ self._weights["context"]

        branch, leaf = np.divmod(self.vocabulary.cells[batch.ranks.ravel()], BRANCHES)
        # Skip single-leaf classes, such as the OOV class: there is nothing to score or learn.
        multi_leaf_positions = np.flatnonzero(self.vocabulary.has_choice[branch])
        path = [
            (np.full_like(branch, ROOT), branch, slice(None)),
            (branch, leaf, multi_leaf_positions),
        ]
        inputs = [projected, projected.take(multi_leaf_positions, axis=0)]
        levels = []
        for (node, target, positions), hidden, output_weights in zip(
            path, inputs, self._weights["outputs"]
        ):
            hidden += self._weights["node_biases"].take(node[positions], axis=0)
            scores = np.tanh(hidden, out=hidden) @ output_weights
            np.exp(scores, out=scores)
            scores *= self.vocabulary.priors.take(node[positions], axis=0)
            normaliser = scores @ np.ones((BRANCHES, 1), np.float32)
            target_indices = np.arange(0, scores.size, BRANCHES) + target[positions]
            levels.append(
                OutputLevel(node, positions, target_indices, hidden, scores, normaliser)
            )
        return context, levels


def initial_state(seed: int) -> np.ndarray:
    """Return the initial weights and Adagrad accumulators of an untrained network."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(N_WEIGHTS)
    layers = _unflatten_layers(weights)
    layers["embeddings"][:] = rng.normal(0, 0.1, LAYER_SHAPES["embeddings"])
    layers["context"][:] = rng.normal(
        0, LAYER_SHAPES["context"][0] ** -0.5, LAYER_SHAPES["context"]
    )
    return np.concatenate([weights, np.ones(N_WEIGHTS)])


def _unflatten_layers(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Split a flat vector into per-layer views shaped by `LAYER_SHAPES`."""
    parts = np.split(
        flat, np.cumsum([math.prod(shape) for shape in LAYER_SHAPES.values()])
    )
    return {
        name: part.reshape(shape)
        for (name, shape), part in zip(LAYER_SHAPES.items(), parts)
    }


def _split_by_equal_mass(
    counts: np.ndarray, max_bins: int
) -> Iterator[tuple[int, int]]:
    """Greedily split descending ``counts`` into at most ``max_bins`` ranges of similar mass."""
    prefix_sums = np.concatenate([[0], np.cumsum(counts)])
    edges = [0]
    while edges[-1] < len(counts):
        assigned_mass = prefix_sums[edges[-1]]
        target_mass = (prefix_sums[-1] - assigned_mass) / (max_bins - len(edges) + 1)
        edges.append(int(np.searchsorted(prefix_sums, assigned_mass + target_mass)))
    return pairwise(edges)
