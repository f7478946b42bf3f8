"""Test the quality classifier against a single-node reference fit and on held-out labels."""

import random
import zlib

import numpy as np
import pytest

from hcplens.llm.quality_classifier import (
    QualityModel,
    extract_text_statistics,
    fit_quality_model,
    fit_isotonic,
    score_quality,
)
from hcplens.llm.queries import quality_scores
from hcplens.llm.text_statistics import STATISTICS, compute_text_statistics
from hcplens.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows, rows_of

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    scored_rows = quality_scores(spark, medium_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )
    assert (
        np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out_rows])
        <= 0.02
    )

    flipped_labels = [
        (doc_id, quality ^ is_held_out(doc_id)) for doc_id, quality in labels.items()
    ]
    flipped_dir = write_corpus(
        tmp_path, read_rows(medium_dir, "documents", "doc_id", "text"), flipped_labels
    )
    assert_same_rows(rows_of(quality_scores(spark, flipped_dir)), scored_rows)


def test_aggregated_normal_equations_give_gaussian_kernel_ridge_fit(spark):
    rng = random.Random(3)
    texts = [
        generate_text(rng, rng.randint(5, 90)).replace(" ", " #" * (n % 3) + " ")
        for n in range(90)
    ]
    quality = np.array([int(n % 3 == 0) for n in range(90)])
    statistics_df = extract_text_statistics(documents(spark, list(enumerate(texts))))
    labels_df = create_small_dataframe(
        spark, list(enumerate(quality.tolist())), LABELS_SCHEMA
    )
    model = QualityModel.from_json(
        fit_quality_model(statistics_df, labels_df, ridge=0.5).to_json()
    )

    statistics = compute_text_statistics(texts)
    features = model.features(statistics)
    penalty = np.append(0.5 * model.weights[:-1], 0)
    assert features.T @ (quality - features @ model.weights) == pytest.approx(
        penalty, abs=1e-8
    )

    scaled = (
        statistics
        / np.maximum(statistics.std(axis=0), 0.05)
        / (1.5 * len(STATISTICS) ** 0.5)
    )
    kernel = np.exp(-((scaled[:, None] - scaled) ** 2).sum(axis=2) / 2)
    assert np.abs(features[:, :-1] @ features[:, :-1].T - kernel).mean() < 0.06


def test_isotonic_fit_matches_max_min_formula():
    rng = np.random.default_rng(4)
    trials = rng.integers(0, 6, 40)
    successes = rng.binomial(trials, np.linspace(0.1, 0.9, 40))
    knots, rates = fit_isotonic(np.arange(40), trials, successes)

    def pooled_rate(first, last):
        return successes[first : last + 1].sum() / trials[first : last + 1].sum()

    expected = [
        max(min(pooled_rate(a, b) for b in range(k, 40)) for a in range(k + 1))
        for k in knots
    ]
    assert knots.tolist() == np.flatnonzero(trials).tolist()
    assert rates == pytest.approx(expected)


def test_text_statistics_are_independent_of_batching():
    texts = [row[1] or "" for row in edge_case_rows()]
    assert (
        compute_text_statistics(texts)
        == np.vstack([compute_text_statistics([t]) for t in texts])
    ).all()


@pytest.mark.parametrize(
    "labels, scores",
    [
        ([], {0.5}),
        ([(4, 1)], {1.0}),
        ([(5, 0), (5, 0), (2, 0), (7, None), (8, 3), (None, 1)], {0.0}),
        ([(5, 0), (5, 1), (7, 1)], {1.0}),
    ],
)
def test_handles_edge_case_rows_and_degenerate_labels(spark, odd_docs, labels, scores):
    statistics_df = extract_text_statistics(odd_docs)
    model = fit_quality_model(
        statistics_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    actual = rows_of(score_quality(statistics_df, model))
    assert_same_rows([row[:1] for row in actual], [row[:1] for row in edge_case_rows()])
    assert {row[1] for row in actual} == scores


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert quality_scores(spark, write_corpus(tmp_path, [], [(1, 1)])).collect() == []
