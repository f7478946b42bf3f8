"""Calibrated document quality classifier trained on labels and text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate Gaussian kernel ridge regression with a
fixed-size linear model, whose normal equations are accumulated per partition. Isotonic regression
then maps ridge scores to probabilities. It is fitted on exact leave-one-out scores, so every label
is used for both training and calibration without label leakage.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hcplens.llm.batches import (
    Batches,
    to_list_array,
    to_numpy_matrix,
    map_texts,
    sum_partitions,
)
from hcplens.llm.documents import doc_id, clean_quality_labels, text
from hcplens.llm.text_statistics import STATISTICS, compute_text_statistics
from hcplens.operators.joins import lookup_join
from hcplens.workspace import materialise_as_table

# Prevents a statistic that is nearly constant in the training data from dominating distances.
MIN_STDDEV = 0.05
# Leave-one-out scores are binned on this grid, so the isotonic fit has a fixed size.
SCORE_GRID = np.linspace(-1.0, 2.0, 3001)


@dataclass(frozen=True)
class QualityModel:
    """Random Fourier feature parameters, ridge weights and calibration curve."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return random Fourier features approximating the kernel, plus a final intercept column."""
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * math.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of statistics."""
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )

    def to_json(self) -> str:
        """Serialise the model to JSON so that it can score other corpora later."""
        return json.dumps(
            {name: values.tolist() for name, values in vars(self).items()}
        )

    @classmethod
    def from_json(cls, json_str: str) -> QualityModel:
        """Load a model serialised by `to_json`."""
        return cls(
            **{name: np.array(values) for name, values in json.loads(json_str).items()}
        )


def extract_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` per input row, materialised for training and scoring.

    Null and empty texts get all-zero statistics and are still included in training and scoring.
    """
    texts = docs.select(doc_id(), text().alias("text"))
    doc_stats = map_texts(
        texts,
        lambda batch: [to_list_array(compute_text_statistics(batch))],
        "statistics array<double>",
    )
    return materialise_as_table(doc_stats)


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 1.5,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the `extract_text_statistics` rows labelled with a ``quality`` of 0 or 1.

    ``bandwidth`` is the kernel width in standard deviations per statistic. Duplicate rows count
    once per occurrence. With only one class, the model always predicts that label; with no labelled
    rows, it predicts 0.5.
    """
    examples = materialise_as_table(
        lookup_join(doc_stats, clean_quality_labels(labels), ["doc_id"]).select(
            "statistics", "quality"
        )
    )
    mean, stddev = _compute_moments(examples)
    rng = np.random.default_rng(seed)
    length_scales = (
        bandwidth * math.sqrt(len(STATISTICS)) * np.maximum(stddev, MIN_STDDEV)
    )
    model = QualityModel(
        mean,
        frequencies=rng.normal(size=(len(STATISTICS), n_features))
        / length_scales[:, None],
        phases=rng.uniform(0, 2 * math.pi, n_features),
        weights=np.zeros(n_features + 1),
        knots=np.zeros(1),
        probabilities=np.full(1, 0.5),
    )

    gram, rhs = _build_normal_equations(examples, model)
    if not gram.any():
        return model
    # Avoid `inv`: OpenBLAS's threaded LU can deadlock in a process that has forked to start a JVM.
    gram_inv = np.linalg.pinv(
        gram + np.diag([ridge] * n_features + [0.0]), hermitian=True
    )
    model = replace(model, weights=gram_inv @ rhs)
    knots, probabilities = fit_isotonic(
        SCORE_GRID, *_compute_leave_one_out_counts(examples, model, gram_inv)
    )
    return replace(model, knots=knots, probabilities=probabilities)


def score_quality(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row from `extract_text_statistics`.

    ``score`` is the probability that the document is high quality.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            scores = model.predict(
                to_numpy_matrix(batch["statistics"], len(STATISTICS))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return doc_stats.mapInArrow(score_batches, "doc_id long, score double")


def fit_isotonic(
    scores: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression on sorted ``scores`` with the pool adjacent violators algorithm.

    Return the scores that have at least one trial and their non-decreasing success rates.
    """
    has_trials = trials > 0
    pools = []
    for count, positives in zip(trials[has_trials], successes[has_trials]):
        length = 1
        while pools and pools[-1][1] * count >= positives * pools[-1][0]:
            count, positives, length = np.add(pools.pop(), (count, positives, length))
        pools.append((count, positives, length))
    counts, positive_counts, lengths = np.array(pools).T
    return scores[has_trials], np.repeat(positive_counts / counts, lengths.astype(int))


def _compute_moments(examples: DataFrame) -> np.ndarray:
    """Return the mean and population standard deviation of each statistic."""
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    agg_exprs = [
        F.array(*(F.zeroifnull(agg_func(column)) for column in columns))
        for agg_func in (F.avg, F.stddev_pop)
    ]
    return np.array(examples.agg(*agg_exprs).first())


def _build_design_matrix(
    batch: pa.RecordBatch, model: QualityModel
) -> tuple[np.ndarray, np.ndarray]:
    features = model.features(to_numpy_matrix(batch["statistics"], len(STATISTICS)))
    return features, batch["quality"].to_numpy()


def _build_normal_equations(
    examples: DataFrame, model: QualityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix ``X.T @ X`` and the right-hand side ``X.T @ y``."""
    shape = (len(model.weights), len(model.weights) + 1)

    def sum_products(batches: Batches) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            features, labels = _build_design_matrix(batch, model)
            total += features.T @ np.column_stack([features, labels])
        return total

    total = sum_partitions(examples, sum_products, math.prod(shape)).reshape(shape)
    return total[:, :-1], total[:, -1]


def _compute_leave_one_out_counts(
    examples: DataFrame, model: QualityModel, gram_inv: np.ndarray
) -> np.ndarray:
    """Count the total and positive examples in each leave-one-out score bin."""

    def build_histogram(batches: Batches) -> np.ndarray:
        counts = np.zeros((2, len(SCORE_GRID)))
        for batch in batches:
            features, labels = _build_design_matrix(batch, model)
            leverage = ((features @ gram_inv) * features).sum(axis=1)
            # Avoid division by zero: a single training example has leverage 1 and zero residual.
            residual = (labels - features @ model.weights) / np.maximum(
                1 - leverage, 1e-9
            )
            bins = np.searchsorted(SCORE_GRID[:-1], labels - residual)
            counts += [
                np.bincount(bins, weights, len(SCORE_GRID))
                for weights in (None, labels)
            ]
        return counts

    return sum_partitions(examples, build_histogram, 2 * len(SCORE_GRID)).reshape(2, -1)
