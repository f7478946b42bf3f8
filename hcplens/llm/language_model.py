"""Score documents by masked pseudo-likelihood under a model trained on the corpus itself.

Each word is masked in turn and predicted from its left and right context; a document's score is
the sum of the log-probabilities (Salazar et al., "Masked Language Model Scoring", 2020). Text is
tokenized on whitespace, without normalization.

Word counts and the `hcplens.llm.window_network` network are both fitted on the full corpus.
Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): in each round, every
partition starts from the shared weights and trains on a slice of its documents, and the results
are averaged.

The network is broadcast, so its vocabulary is limited to frequent words and all others share one
rare-word bucket. That bucket's probability is split in proportion to their counts, which are kept
in a table and joined at scoring time.
"""

from __future__ import annotations

import math
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.llm.batches import Batches, split_batches, sanitize_utf8, sum_partitions
from hcplens.llm.documents import doc_id, with_row_id, text
from hcplens.llm.window_network import Vocabulary, WindowNetwork, initial_state
from hcplens.llm.words import Words
from hcplens.operators.joins import skew_aware_join
from hcplens.workspace import SCRATCH_CODEC, new_run_dir

# Bytes of text that a task pre-aggregates before emitting partial word counts to Spark.
WORD_COUNT_BLOCK_BYTES = 2**23
WORD_COUNTS_SCHEMA = "word long, uses long"
# Scores are summed as fixed-point integers so the result does not depend on shuffle order.
UNITS_PER_NAT = 2**28


class LanguageModel(NamedTuple):
    """The `Vocabulary` constructor arguments and the network state.

    ``counts_dir`` is the path of the full word count table, which `score_documents` requires.
    """

    hashes: np.ndarray
    counts: np.ndarray
    rare_words: int
    state: np.ndarray
    counts_dir: str = ""

    def network(self) -> WindowNetwork:
        """Build an independent network that can be trained without mutating this model."""
        return WindowNetwork(
            Vocabulary(self.hashes, self.counts, self.rare_words), self.state
        )

    def save(self, path: str) -> None:
        """Write the model to a new file. ``counts_dir`` is referenced, not copied."""
        with Path(path).open("xb") as file:
            np.savez(file, **self._asdict())

    @classmethod
    def load(cls, path: str) -> LanguageModel:
        """Load a model written by `save`."""
        with np.load(path) as saved:
            return cls(**saved)._replace(counts_dir=str(saved["counts_dir"]))


def train_language_model(
    docs: DataFrame,
    min_share: float = 1e-6,
    n_slices: int = 3,
    epochs: int = 1,
    seed: int = 0,
    counts_dir: str | None = None,
) -> LanguageModel:
    """Train on the full corpus for ``epochs``, averaging weights ``n_slices`` times per epoch.

    Word counts are written to the new directory ``counts_dir``, which must be kept as long as the
    model. It defaults to a path under ``spark.checkpoint.dir``. A word is in the vocabulary if it
    occurs at least twice and makes up at least ``min_share`` of the corpus, so at most
    ``1 / min_share`` words are broadcast.

    Rows are not deduplicated. A corpus without words produces an untrained model. The weights
    vary slightly with the partitioning of ``docs``.
    """
    texts = sanitize_utf8(docs.select(text().alias("text")))
    counts_dir = counts_dir or new_run_dir(docs.sparkSession, "word-counts")
    _count_words(texts).write.parquet(counts_dir, compression=SCRATCH_CODEC)
    vocabulary = _collect_frequent_words(
        _read_word_counts(docs.sparkSession, counts_dir), min_share
    )
    model = LanguageModel(*vocabulary, initial_state(seed), counts_dir)
    for epoch in range(epochs):
        slice_col = F.pmod(F.xxhash64("text", F.lit(seed + epoch)), F.lit(n_slices))
        for slice_id in range(n_slices):
            model = _train_and_average(model, texts.filter(slice_col == slice_id), seed)
    return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity`` for each input row.

    ``log_likelihood`` is the pseudo-log-likelihood in nats, and ``perplexity`` is
    ``exp(-log_likelihood / n_tokens)``; higher perplexity means the text is less like the corpus.
    A text without words has log-likelihood 0 and null perplexity. Identical texts get identical
    scores. Unseen words are scored as if they occurred once in the corpus.
    """
    broadcast_model = _broadcast_model(docs, model)

    def score_partition(batches: Batches) -> Batches:
        network = LanguageModel(*broadcast_model.value).network()
        for block in split_batches(batches):
            token_counts, log_likelihoods, offsets, rare_hashes, rare_counts = (
                network.scores(block["text"].to_pylist())
            )
            rare_entries = pa.StructArray.from_arrays(
                [rare_hashes.view(np.int64), rare_counts], ["word", "repeats"]
            )
            rare_words = pa.ListArray.from_arrays(
                offsets.astype(np.int32), rare_entries
            )
            columns = [
                block["doc_id"],
                token_counts,
                log_likelihoods.astype(np.float64),
                rare_words,
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "by_network", "rare"])

    rare_ddl = "rare array<struct<word: long, repeats: long>>"
    scored = with_row_id(
        sanitize_utf8(docs.select(doc_id(), text().alias("text"))).mapInArrow(
            score_partition,
            f"doc_id long, n_tokens long, by_network double, {rare_ddl}",
        )
    )
    log_likelihood = F.col("by_network") + F.zeroifnull("by_counts")
    return (
        scored.join(_compute_rare_word_corrections(scored, model), "row_id", "left")
        .select("doc_id", "n_tokens", log_likelihood.alias("log_likelihood"))
        .withColumn("perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens")))
    )


def _compute_rare_word_corrections(
    scored: DataFrame, model: LanguageModel
) -> DataFrame:
    """Return the log-likelihood correction ``by_counts`` for each ``row_id``.

    Each occurrence of a ``rare`` word adds the log ratio of its count to the mean rare-word count.
    """
    mean_count = float(max(model.counts[-1], 1) / max(model.rare_words, 1))
    correction = F.col("repeats") * F.log(F.coalesce("uses", F.lit(1)) / mean_count)
    # Unmatched words default to a count of 1, so words seen once can be left out of the join.
    word_counts = _read_word_counts(scored.sparkSession, model.counts_dir).filter(
        "uses > 1"
    )
    return (
        skew_aware_join(
            scored.select("row_id", F.inline("rare")), word_counts, ["word"], "left"
        )
        .groupBy("row_id")
        .agg(
            (
                F.sum(F.rint(correction * UNITS_PER_NAT).cast("long")) / UNITS_PER_NAT
            ).alias("by_counts")
        )
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the hash (``word``) and count (``uses``) of each distinct word in the corpus."""

    def count_partition(batches: Batches) -> Batches:
        for chunk in split_batches(batches, WORD_COUNT_BLOCK_BYTES):
            hashes = [
                Words(block["text"].to_pylist()).hashes
                for block in split_batches([chunk])
            ]
            unique_hashes, counts = np.unique(
                np.concatenate(hashes), return_counts=True
            )
            yield pa.record_batch(
                {"word": unique_hashes.view(np.int64), "uses": counts}
            )

    return (
        texts.mapInArrow(count_partition, WORD_COUNTS_SCHEMA)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )


def _read_word_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    return spark.read.schema(WORD_COUNTS_SCHEMA).parquet(counts_dir)


def _collect_frequent_words(
    word_counts: DataFrame, min_share: float
) -> tuple[np.ndarray, np.ndarray, int]:
    """Collect the frequent words and return the `Vocabulary` constructor arguments."""
    n_distinct, n_tokens = word_counts.agg(
        F.count("*"), F.zeroifnull(F.sum("uses"))
    ).first()
    frequent = word_counts.filter(
        F.col("uses") >= max(2, math.ceil(n_tokens * min_share))
    ).toArrow()
    frequent = frequent.sort_by([("uses", "descending"), ("word", "ascending")])
    hashes = frequent["word"].to_numpy().view(np.uint64)
    counts = frequent["uses"].to_numpy()
    return hashes, np.append(counts, n_tokens - counts.sum()), n_distinct - len(hashes)


def _train_and_average(
    model: LanguageModel, texts: DataFrame, seed: int
) -> LanguageModel:
    """Train a copy of ``model`` per partition and average the results, weighted by word count."""
    broadcast_model = _broadcast_model(texts, model)

    def compute_weighted_update(batches: Batches) -> np.ndarray:
        network = LanguageModel(*broadcast_model.value).network()
        previous_state = network.state.copy()
        rng = np.random.default_rng(seed)
        n_tokens = sum(
            network.learn(block["text"].to_pylist(), rng)
            for block in split_batches(batches)
        )
        return n_tokens * np.append(network.state - previous_state, 1.0)

    weighted_sum = sum_partitions(texts, compute_weighted_update, len(model.state) + 1)
    broadcast_model.unpersist()
    return model._replace(
        state=model.state + weighted_sum[:-1] / max(weighted_sum[-1], 1)
    )


def _broadcast_model(df: DataFrame, model: LanguageModel) -> Broadcast:
    # Use a plain tuple because broadcast values are pickled without their class definitions.
    return df.sparkSession.sparkContext.broadcast(tuple(model))
