"""Test the masked language model's probabilities, gradients and performance on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from hcplens.llm import window_network
from hcplens.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from hcplens.llm.window_network import N_WEIGHTS, initial_state
from hcplens.llm.words import CHARACTER_BASE, Words, mix_bits
from tests.llm.corpus import documents, edge_case_rows, split_words
from tests.support import assert_same_rows, rows_of

VOCABULARY = [f"w{i}" for i in range(1500)]


def random_model():
    counts = np.append(30_000 // np.arange(1, len(VOCABULARY) + 1), 500)
    state = initial_state(0)
    state[:N_WEIGHTS] = np.random.default_rng(5).normal(0, 0.3, N_WEIGHTS)
    return LanguageModel(Words(VOCABULARY).hashes, counts, 1, state)


def generate_sequential_text(rng):
    """Generate text in which each word is usually predictable from either adjacent word."""
    word_ids = [rng.randrange(60)]
    for _ in range(199):
        word_ids.append((word_ids[-1] + rng.choice([1, 1, 1, 7])) % 60)
    return " ".join(VOCABULARY[word_id] for word_id in word_ids)


def test_word_probabilities_sum_to_one():
    _, scores = random_model().network().log_likelihoods([*VOCABULARY, "rare"])
    assert np.exp(scores).sum() == pytest.approx(1, abs=1e-5)


def test_score_is_independent_of_other_texts_in_batch():
    network = random_model().network()
    rng = random.Random(6)
    texts = [
        " ".join(rng.choices(VOCABULARY, k=length))
        for length in (1, 0, 31, 2, 3000, 33)
    ]
    unbatched_scores = [network.log_likelihoods([text])[1][0] for text in texts]
    assert network.log_likelihoods(texts)[1] == pytest.approx(
        unbatched_scores, rel=1e-6
    )


def test_gradient_matches_finite_differences():
    model = random_model()
    texts = ["w1 w2 rare w700 w1 w40", "w3 w9"]
    network = model.network()
    gradient = network.gradient(network.vocabulary.runs(texts))

    def loss(index, delta):
        perturbed = model.network()
        perturbed.state[index] += delta
        return -perturbed.log_likelihoods(texts)[1].sum()

    large_gradient_indices = np.flatnonzero(np.abs(gradient) > 0.05)
    for index in large_gradient_indices[:: len(large_gradient_indices) // 40]:
        numerical_gradient = (loss(index, 0.01) - loss(index, -0.01)) / 0.02
        assert gradient[index] == pytest.approx(numerical_gradient, rel=0.02, abs=2e-3)


def test_singleton_word_class_skips_second_softmax(monkeypatch):
    network, exp = random_model().network(), np.exp

    def count_softmaxes(word):
        sizes, texts = [], [f"{word} " * 1000]
        monkeypatch.setattr(
            np, "exp", lambda x, **kwargs: sizes.append(len(x)) or exp(x, **kwargs)
        )
        network.log_likelihoods(texts)
        network.gradient(network.vocabulary.runs(texts))
        return sum(sizes)

    assert (
        count_softmaxes("rare")
        == count_softmaxes("w0")
        == count_softmaxes("w700") - 2 * 1000
    )


def test_scoring_tokenizes_each_text_once(spark, monkeypatch):
    docs = documents(spark, [(1, "a b a"), (2, "c")])
    model = train_language_model(docs, epochs=0)
    n_tokenized = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        window_network,
        "Words",
        lambda texts: n_tokenized.add(len(texts)) or Words(texts),
    )
    assert len(score_documents(docs, model).collect()) == n_tokenized.value == 2


def test_word_hashes_are_compatible_with_saved_models():
    texts = ["a größer", "", " ab  a"]
    polynomial_hashes = [
        sum(
            (ord(char) + 1) * CHARACTER_BASE**position
            for position, char in enumerate(word)
        )
        % 2**64
        for word in " ".join(texts).split()
    ]
    assert (
        Words(texts).hashes.tolist()
        == mix_bits(np.array(polynomial_hashes, np.uint64)).tolist()
    )


def test_training_counts_all_words_and_learns_word_order(spark, tmp_path):
    rng = random.Random(7)
    texts = [generate_sequential_text(rng) for _ in range(1500)] + ["once only"]
    train_language_model(documents(spark, list(enumerate(texts)))).save(
        f"{tmp_path}/model"
    )
    model = LanguageModel.load(f"{tmp_path}/model")
    counts = sorted(Counter(" ".join(texts).split()).values(), reverse=True)
    assert (model.counts.tolist(), model.rare_words) == ([*counts[:-2], 2], 2)

    held_out = generate_sequential_text(rng)
    shuffled = " ".join(rng.sample(held_out.split(), 200))
    scored = score_documents(documents(spark, [(0, held_out), (1, shuffled)]), model)
    held_out_perplexity, shuffled_perplexity = (
        row.perplexity for row in sorted(scored.collect())
    )
    assert held_out_perplexity < 3 and shuffled_perplexity > 60


def test_out_of_vocabulary_words_use_unigram_probabilities(spark, tmp_path):
    counts = {"common": 900, "often": 60, "seldom": 6, "twice": 2, "once": 1}
    corpus = documents(
        spark, list(enumerate(f"{word} " * n for word, n in counts.items()))
    )
    train_language_model(corpus, min_share=0.1, epochs=0).save(f"{tmp_path}/model")
    model = LanguageModel.load(f"{tmp_path}/model")
    assert len(model.hashes) == 1

    texts = [*counts, "unseen", "", *["often common twice often unseen seldom"] * 2]
    rows = [(len(text), text) for text in texts]
    total = sum(counts.values())
    expected = sorted(
        (doc_id, sum(math.log(counts.get(word, 1) / total) for word in text.split()))
        for doc_id, text in rows
    )
    scored = score_documents(documents(spark, rows), model).select(
        "doc_id", "log_likelihood"
    )
    actual = sorted(rows_of(scored))
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-5)
    assert actual[-1] == actual[-2]


def test_edge_case_rows_are_scored_without_truncation(odd_docs):
    actual = rows_of(score_documents(odd_docs, train_language_model(odd_docs)))
    assert_same_rows(
        [row[:2] for row in actual],
        [(r[0], len(split_words(r[1]))) for r in edge_case_rows()],
    )
    for _, n_tokens, log_likelihood, perplexity in actual:
        if n_tokens:
            assert 1 < perplexity == pytest.approx(math.exp(-log_likelihood / n_tokens))
        else:
            assert (log_likelihood, perplexity) == (0, None)


def test_model_trained_on_empty_corpus_can_score(spark, no_docs):
    model = train_language_model(no_docs)
    assert score_documents(no_docs, model).collect() == []
    assert rows_of(score_documents(documents(spark, [(1, "a b")]), model)) == [
        (1, 2, 0.0, 1.0)
    ]
