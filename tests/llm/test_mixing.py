"""Test domain posteriors for unlabelled texts, and sampling rates against mixture targets."""

import random
from collections import Counter

import numpy as np
import pytest

from hcplens.llm.mixing import Mixture, fit_rates, plan_mixture, resample
from hcplens.llm.queries import LANGUAGE_WEIGHTS, language_examples, mixture_rates
from hcplens.sources.tables import create_small_dataframe
from hcplens.workspace import materialise_as_table
from tests.llm.corpus import (
    edge_case_rows,
    padded,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, rows_of

MEMBERSHIP_SCHEMA = "doc_id long, n_rows long, n_tokens long, posteriors array<double>"


def fit_sampling_rates(spark, tokens, posteriors, *fit_args):
    rows = [
        (n, 1, *row) for n, row in enumerate(zip(tokens.tolist(), posteriors.tolist()))
    ]
    rates = fit_rates(
        create_small_dataframe(spark, rows, MEMBERSHIP_SCHEMA), *fit_args
    ).orderBy("doc_id")
    return np.array([row.rate for row in rates.collect()])


def test_classifies_partially_labelled_corpus_and_meets_targets(spark, tmp_path):
    rng = random.Random(15)
    langs = rng.choices(list(LANGUAGE_WEIGHTS), [6, 2, 1, 1], k=1200)
    rows = [
        (n, generate_text(rng, rng.randint(30, 90), lang), lang if n % 2 else None)
        for n, lang in enumerate(langs)
    ]
    plan = mixture_rates(
        spark, write_corpus(tmp_path, [*rows, (-1, "zzz", None)])
    ).collect()
    assert all(row[f"p_{langs[row.doc_id]}"] > 0.99 for row in plan if row.doc_id >= 0)
    assert all(0.5 < row.p_en < 0.7 for row in plan if row.doc_id < 0)

    budget = sum(row.n_tokens for row in plan)
    for lang, weight in LANGUAGE_WEIGHTS.items():
        tokens = np.array([row.n_tokens * row[f"p_{lang}"] for row in plan])
        assert tokens @ [row.rate for row in plan] == pytest.approx(
            weight * budget, rel=1e-3
        )
        assert tokens @ [row.copies for row in plan] == pytest.approx(
            weight * budget, rel=0.1
        )


def test_overlapping_domains_meet_targets_within_rate_bounds(spark):
    rng = np.random.default_rng(16)
    tokens = rng.integers(1, 500, 300)
    posteriors = rng.dirichlet([1.0, 0.5, 0.3], 300)
    rates = fit_sampling_rates(spark, tokens, posteriors, [1, 1, 1], 36_000, 1.3)
    assert (rates * tokens) @ posteriors == pytest.approx([12_000] * 3, rel=1e-4)
    assert 0 <= rates.min() < 0.01 and 1.29 < rates.max() <= 1.3


def test_infeasible_targets_use_least_squares_fit(spark, caplog):
    tokens = np.array([100, 100])
    posteriors = np.array([[0.9, 0.1], [0.6, 0.4]])
    rates = fit_sampling_rates(spark, tokens, posteriors, [1, 3], 200, 4.0)

    def loss(rates):
        residuals = (rates * tokens) @ posteriors - [50, 150]
        return (residuals**2 / (tokens @ posteriors)).sum(axis=-1)

    grid = np.stack(np.meshgrid(*[np.linspace(0, 4, 401)] * 2), axis=-1)
    assert loss(rates) <= loss(grid).min() + 1e-6
    assert "cannot be met" in caplog.text


def test_default_budget_is_feasible_without_oversampling(spark, caplog):
    tokens = np.array([900, 10, 90])
    posteriors = np.array([[0.9999, 0.0001], [0.9, 0.1], [0.0, 1.0]])
    rates = fit_sampling_rates(spark, tokens, posteriors, [1, 1], None, 1.0)
    # The last two texts give the domains 9 and 91 tokens; the first makes up the difference of 82.
    max_domain_tokens = 91 + 0.0001 * 82 / 0.9998
    assert (rates * tokens) @ posteriors == pytest.approx(
        [max_domain_tokens] * 2, rel=2e-5
    )
    assert "cannot be met" not in caplog.text


@pytest.mark.parametrize("overlap", [0.02, 0.5])
def test_default_budget_is_largest_with_target_proportions(spark, caplog, overlap):
    rng = np.random.default_rng(17)
    tokens = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([overlap] * 4, 400)
    # This sample maximises a linear objective, so no sample with the same proportions is larger.
    max_domain_tokens = (
        tokens * (posteriors @ [-0.2, -0.1, 0.3, 1.0] > 0)
    ) @ posteriors
    rates = fit_sampling_rates(
        spark, tokens, posteriors, max_domain_tokens.tolist(), None, 1.0
    )
    assert (rates * tokens) @ posteriors == pytest.approx(max_domain_tokens, rel=1e-4)
    assert 0 <= rates.min() and rates.max() <= 1
    assert "cannot be met" not in caplog.text


def test_proportions_infeasible_at_any_budget_are_approximated(spark, caplog):
    tokens = np.array([100, 100])
    posteriors = np.array([[0.9, 0.1], [0.6, 0.4]])
    assert fit_sampling_rates(spark, tokens, posteriors, [1, 3], None, 1.0)[1] > 0.5
    assert "cannot be met" in caplog.text


def test_edge_case_rows_are_resampled_as_planned(odd_docs):
    mixture = Mixture({"en": 1, "de": 1, "unseen": 5}, tokens=1000, max_rate=3)
    plan = materialise_as_table(
        plan_mixture(odd_docs, language_examples(odd_docs), mixture)
    )
    row_counts = Counter((doc_id, text or "") for doc_id, text, _ in edge_case_rows())
    expected = [
        (doc_id, count, len(split_words(text)))
        for (doc_id, text), count in row_counts.items()
    ]
    plan_rows = plan.collect()
    assert_same_rows(
        [(row.doc_id, row.n_rows, row.n_tokens) for row in plan_rows], expected
    )
    assert all(set(row.posteriors) == {"en", "de"} for row in plan_rows)
    assert all(row.rate == 0 for row in plan_rows if not row.n_tokens)

    resampled = resample(odd_docs, plan)
    assert resampled.columns == odd_docs.columns
    actual = rows_of(resampled)
    assert set(actual) <= set(padded(edge_case_rows()))
    assert (
        len(actual)
        == sum(row.n_rows * row.copies for row in plan_rows)
        > len(set(actual))
    )


def test_keeps_each_nonblank_row_once_without_examples(odd_docs, no_docs):
    mixture = Mixture(LANGUAGE_WEIGHTS)
    resampled = resample(
        odd_docs, plan_mixture(odd_docs, language_examples(no_docs), mixture)
    )
    assert_same_rows(
        rows_of(resampled),
        padded(row for row in edge_case_rows() if split_words(row[1])),
    )
    assert plan_mixture(no_docs, language_examples(odd_docs), mixture).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        Mixture({"en": -1})
