"""Test quality metrics against a pure-Python reference, and the risk bound of calibrated cutoffs."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hcplens.llm.distributions import binomial_upper_bound
from hcplens.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    evaluate_quality,
    drop_low_quality,
    compute_quality_metrics,
)
from hcplens.llm.queries import quality_verdicts
from hcplens.sources.tables import create_small_dataframe
from hcplens.workspace import materialise_as_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    padded,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, rows_of

LABELS_SCHEMA = "doc_id long, quality int"


def expected_quality_metrics(doc_id, text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + n
            for start, t in enumerate(trigrams)
            if trigram_counts[t] > 1
            for n in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    counts = len(words), len("".join(words)), sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        *counts,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
        not failed,
    )


def binomial_cdf(successes, trials, rate):
    def log_pmf(k):
        log_coefficient = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        return log_coefficient + k * math.log(rate) + (trials - k) * math.log1p(-rate)

    return sum(math.exp(log_pmf(k)) for k in range(successes + 1))


def test_metrics_and_base_rules_match_reference(spark, tmp_path):
    rng = random.Random(13)
    fragments = [
        "a ",
        "b ",
        "A ",
        "c",
        "😀 ",
        "#",
        "<|>",
        "\n",
        "\n",
        "\r\n",
        " \n",
        " ",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(250))) for _ in range(150)]
    unique_words = [f"w{n}" for n in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        *(unique_words[:n] + unique_words[:15] for n in (44, 45)),
    ]
    rows = [
        *enumerate([*texts, *map(" ".join, boundary_cases), "so " * 50_000], 100),
        *edge_case_rows(),
    ]
    actual = rows_of(quality_verdicts(spark, write_corpus(tmp_path, rows)))
    assert_same_rows(
        [row[:8] for row in actual],
        [expected_quality_metrics(*row[:2]) for row in rows],
    )


def test_binomial_upper_bound_is_exact(spark):
    cases = [(0, 1), (0, 86), (3, 20), (20, 21), (40, 5000), (30_000, 1_000_000)]
    counts_df = create_small_dataframe(
        spark, [*cases, (0, 0), (4, 4)], "k long, n long"
    )
    bounds = rows_of(
        counts_df.select(binomial_upper_bound(F.col("k"), F.col("n"), 0.01))
    )
    for case, (bound,) in zip(cases, bounds):
        assert binomial_cdf(*case, bound) == pytest.approx(0.01, rel=1e-5)
    assert bounds[-2:] == [(1.0,), (1.0,)]


def test_per_stratum_cutoffs_generalise_to_unlabelled_documents(spark):
    """Good German texts have the symbol rate of low-quality English and overlap with low-quality German."""
    rng = random.Random(14)
    symbol_rates = {"en": (0.0, 0.3), "de": (0.3, 0.6), "fr": (0.0, 0.9)}

    def make_text(lang, is_good):
        rate = symbol_rates[lang][not is_good] * rng.uniform(0.6, 1.4)
        return " ".join(
            word + "#" * (rng.random() < rate)
            for word in generate_text(rng, 80).split()
        )

    doc_specs = [(lang, n % 2) for lang in ("en", "de") for n in range(1600)] + [
        ("fr", 0)
    ] * 20
    rows = [
        (n, make_text(lang, is_good), lang)
        for n, (lang, is_good) in enumerate(doc_specs)
    ]
    labels = [(n, is_good) for n, (_, is_good) in enumerate(doc_specs) if n % 4 < 2]
    # Duplicates of one good text must not count as independent calibration samples.
    duplicate_text = make_text("fr", True)
    rows += [(n, duplicate_text, "fr") for n in range(-500, 0)]
    labels += [(n, 1) for n in range(-500, 0)]

    metrics_df = materialise_as_table(
        compute_quality_metrics(documents(spark, rows), "lang")
    )
    cutoffs_df = materialise_as_table(
        calibrate_cutoffs(
            metrics_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
        )
    )
    symbol_cutoffs = {
        row.stratum: row for row in cutoffs_df.filter("rule = 'symbols'").collect()
    }
    assert (
        set(symbol_cutoffs) == {"en", "de"}
        and symbol_cutoffs["en"].cutoff < 0.2 < symbol_cutoffs["de"].cutoff
    )
    assert all(
        row.n_good == 400 and row.risk_bound <= 0.05 for row in symbol_cutoffs.values()
    )
    assert symbol_cutoffs["en"].risk_bound >= 1 - (0.05 / 3) ** (1 / 400) - 1e-9

    rejected_unlabelled_df = apply_cutoffs(metrics_df, cutoffs_df).filter(
        "doc_id % 4 >= 2 AND NOT kept"
    )
    rejected_counts = Counter(
        doc_specs[row.doc_id] for row in rejected_unlabelled_df.collect()
    )
    assert max(rejected_counts["en", 1], rejected_counts["de", 1]) <= 0.05 * 400
    assert (
        rejected_counts["en", 0] >= 390
        and rejected_counts["de", 0] >= 150
        and rejected_counts["fr", 0] == 0
    )


def test_filtering_edge_case_rows_preserves_columns(spark, odd_docs):
    labels_df = create_small_dataframe(
        spark, [(5, 1), (5, 0), (6, None), (None, 1), (7, 2), (99, 0)], LABELS_SCHEMA
    )
    filtered_df = drop_low_quality(odd_docs, labels_df)
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(
        rows_of(filtered_df),
        padded(r for r in edge_case_rows() if expected_quality_metrics(*r[:2])[-1]),
    )


def test_empty_corpus_returns_no_rows(spark, no_docs):
    assert (
        evaluate_quality(
            no_docs, create_small_dataframe(spark, [(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )


def test_filtering_scans_source_files_and_matches_quality_verdicts(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    filtered_df = drop_low_quality(docs_df, labels_df)
    verdicts = evaluate_quality(docs_df, labels_df).collect()
    assert set(docs_df.inputFiles()) <= set(filtered_df.inputFiles())
    assert any(row.failed_rules and not row.base_failed for row in verdicts)
    assert_same_rows(
        rows_of(filtered_df.select("doc_id")),
        [(row.doc_id,) for row in verdicts if row.kept],
    )
