"""Jobs that run each corpus operator on the tables in a data directory and return flat reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.llm.decontamination import find_contamination
from hcplens.llm.language_model import score_documents, train_language_model
from hcplens.llm.license_scan import scan_licenses
from hcplens.llm.minhash import Similarity
from hcplens.llm.mixing import Mixture, plan_mixture
from hcplens.llm.near_duplicates import find_near_duplicate_groups
from hcplens.llm.quality_classifier import (
    extract_text_statistics,
    fit_quality_model,
    score_quality,
)
from hcplens.llm.quality_rules import evaluate_quality
from hcplens.llm.secret_scan import KNOWN_PATTERNS, CANDIDATE_PATTERN, scan_secrets
from hcplens.llm.sharding import assign_shards

SHARDS = 8
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
HOLDOUT_FOLDS = 5
# Dropping a good document costs more than keeping a bad one, so the threshold is below 0.5.
MIN_QUALITY_SCORE = 0.3
# License names whose occurrences are counted in the license report.
BASE_TEMPLATES = ("MIT License", "Apache License", "General Public License")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_examples(docs: DataFrame) -> DataFrame:
    """Return labelled examples that use each document's declared language as its domain."""
    return docs.select("text", F.col("lang").alias("domain"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share 80% of their four-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), Similarity(shingle_words=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good. Training excludes ``held_out`` labels."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLDOUT_FOLDS == 0
    )
    features = extract_text_statistics(read_corpus_table(spark, data_dir))
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return score_quality(features, fit_quality_model(features, train_labels)).select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the `BASE_TEMPLATES`, while
    ``labels`` covers all templates. ``score`` is the highest span similarity, or 0 with no spans.
    """

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{spans_col}.label")), ",")

    base_spans = F.filter("spans", lambda span: span.template.isin(*BASE_TEMPLATES))
    scan_results = scan_licenses(read_corpus_table(spark, data_dir)).withColumn(
        "base", base_spans
    )
    return scan_results.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").cast("long").alias("first_word"),
        F.array_max("base.first_word").cast("long").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
        _format_structs(F.col("spans"), "label", "first_word", "end_word").alias(
            "spans"
        ),
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates so that the language mix matches `LANGUAGE_WEIGHTS`."""
    docs = read_corpus_table(spark, data_dir)
    plan = plan_mixture(docs, language_examples(docs), Mixture(LANGUAGE_WEIGHTS))
    posteriors = (
        F.zeroifnull(F.col("posteriors")[lang]).alias(f"p_{lang}")
        for lang in LANGUAGE_WEIGHTS
    )
    return plan.select("doc_id", "n_rows", "n_tokens", *posteriors, "rate", "copies")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across `SHARDS` shards balanced by byte size.

    ``law`` names the balancing strategy. Balancing by bytes does not guarantee stable assignments
    when a shard is added, so ``grown_shard`` is null.
    """
    return assign_shards(read_corpus_table(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with matches as ``item:distance:start:end``."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size(F.array_distinct("matches.item_id")).cast("long").alias("n_items"),
        _format_structs(F.col("matches"), "item_id", "distance", "start", "end").alias(
            "matches"
        ),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, counts by kind and a digest of known-pattern spans."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    known_spans = F.filter("spans", lambda span: span.kind != CANDIDATE_PATTERN.kind)
    return scan_secrets(read_corpus_table(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in KNOWN_PATTERNS),
        F.sha2(_format_structs(known_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(F.col("spans"), "kind", "start", "end").alias("spans"),
        count_spans(CANDIDATE_PATTERN.kind),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_corpus_table(spark, data_dir)
    return score_documents(docs, train_language_model(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and quality rule results, calibrated per language."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return evaluate_quality(read_corpus_table(spark, data_dir), labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as comma-separated entries with colon-separated fields."""
    entries = F.transform(
        structs, lambda entry: F.concat_ws(":", *(entry[f] for f in fields))
    )
    return F.array_join(entries, ",")
