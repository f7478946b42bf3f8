"""Soft domain classification of documents using naive Bayes over hashed words."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hcplens.llm.documents import KEY, select_with_key, let, split_words, text
from hcplens.workspace import materialise_as_table

# Number of hash buckets, which caps the row count of the classifier's broadcast table.
BUCKETS = 2**17
SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """Domain labels, their log priors, and log-likelihoods (``log_chances``) per hash ``bucket``."""

    domains: list[str]
    log_priors: list[float]
    buckets: DataFrame


def train_domain_classifier(
    examples: DataFrame, domains: Iterable[str], examples_per_domain: int = 5000
) -> DomainClassifier:
    """Train a classifier for the ``domains`` present in a table of ``text`` and ``domain``.

    Domains with more than ``examples_per_domain`` rows are downsampled to roughly that many using
    a hash of the text. Rows with a null or unlisted domain are ignored.
    """
    labelled = examples.select(F.col("domain").cast("string"), text().alias("text"))
    labelled = labelled.filter(F.col("domain").isin(list(domains)))
    domain_sizes = dict(sorted(labelled.groupBy("domain").count().collect()))
    sample_rate = F.lit(0.0)
    for domain, size in domain_sizes.items():
        sample_rate = F.when(
            F.col("domain") == domain, examples_per_domain / size
        ).otherwise(sample_rate)

    counts_by_domain = F.array(
        *(F.count_if(F.col("domain") == domain) for domain in domain_sizes)
    )
    bucket_counts = materialise_as_table(
        labelled.filter(uniform(F.col("text")) < sample_rate)
        .select("domain", F.explode(_tokenize()).alias("word"))
        .groupBy(_hash_bucket())
        .agg(counts_by_domain.cast("array<long>").alias("uses"))
    )
    token_totals = bucket_counts.agg(
        F.array(*(F.sum(F.col("uses")[d]) for d in range(len(domain_sizes))))
    ).first()[0]
    log_likelihoods = [
        F.log((F.col("uses")[d] + SMOOTHING) / ((total or 0) + SMOOTHING * BUCKETS))
        for d, total in enumerate(token_totals)
    ]
    return DomainClassifier(
        list(domain_sizes),
        [math.log(size / sum(domain_sizes.values())) for size in domain_sizes.values()],
        bucket_counts.select("bucket", F.array(*log_likelihoods).alias("log_chances")),
    )


def predict_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return each document's key, ``n_rows``, ``n_tokens`` (word count) and domain ``posteriors``.

    Rows with the same id and text are deduplicated and counted in ``n_rows``. Naive Bayes is
    overconfident, so the log-likelihood is divided by the square root of the word count. A text
    with no known words falls back to the priors.
    """
    log_likelihoods = [
        F.zeroifnull(F.sum(F.col("log_chances")[d]))
        for d in range(len(classifier.domains))
    ]
    temperature = F.col("n_rows") * F.sqrt(F.greatest("n_tokens", F.lit(1)))
    logits = F.zip_with(
        F.lit(classifier.log_priors).cast("array<double>"),
        "evidence",
        lambda log_prior, log_likelihood: log_prior + log_likelihood / temperature,
    )
    return (
        select_with_key(docs, text().alias("text"))
        .select(*KEY, F.posexplode_outer(_tokenize()).alias("place", "word"))
        .select(*KEY, "place", _hash_bucket())
        .join(F.broadcast(classifier.buckets), "bucket", "left")
        .groupBy(*KEY)
        .agg(
            F.count_if(F.zeroifnull("place") == 0).alias("n_rows"),
            F.count("place").alias("all_tokens"),
            F.array(*log_likelihoods).cast("array<double>").alias("evidence"),
        )
        .withColumn("n_tokens", F.expr("all_tokens div n_rows"))
        .select(*KEY, "n_rows", "n_tokens", let(logits, _softmax).alias("posteriors"))
    )


def uniform(*columns: Column) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def _tokenize() -> Column:
    return split_words(F.lower(text()))


def _hash_bucket() -> Column:
    bucket = F.pmod(F.xxhash64("word"), F.lit(BUCKETS))
    return F.when(F.col("word").isNotNull(), bucket).alias("bucket")


def _softmax(logits: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        total = F.aggregate(exp_logits, F.lit(0.0), lambda acc, x: acc + x)
        return let(total, lambda total: F.transform(exp_logits, lambda x: x / total))

    return let(
        F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits))), normalize
    )
