"""Quality rules with cutoffs calibrated to bound the false rejection rate of good documents.

Each rule limits one ratio, such as symbols per word. Its candidate cutoffs form a predefined grid
from lenient to strict, so all labelled documents serve as a holdout set. Within each stratum, the
rules are tightened together as long as an exact binomial upper bound on the false rejection rate
stays within the target. Fixed-sequence testing of the nested steps needs no multiple-testing
correction, and a Bonferroni correction is applied across strata (Angelopoulos et al., "Learn then
Test", 2021). Each rule is then relaxed to the cutoff that best separates the labels, which can
only lower the risk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hcplens.llm.distributions import binomial_upper_bound
from hcplens.llm.documents import (
    WHITE_SPACE,
    doc_id,
    select_with_key,
    let,
    clean_quality_labels,
    split_words,
    text,
    pack_row,
    window_hashes,
)
from hcplens.operators.joins import split_by_bitmap_filter, broadcast_or_skew_join
from hcplens.workspace import materialise_as_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "[#*$%&|<>]"
CUTOFF_GRID_STEPS = 24
ANY_RULE = "*"


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document if the ratio of metric ``part`` to metric ``whole`` exceeds a cutoff."""

    name: str
    part: str
    whole: str
    lenient: float
    strict: float

    def ratio(self) -> Column:
        """Return the ratio to compare against the cutoff."""
        return F.col(self.part) / F.greatest(self.whole, F.lit(1))

    def ladder(self) -> Column:
        """Return the candidate cutoffs as a geometric sequence from ``lenient`` to ``strict``."""
        factor = (self.strict / self.lenient) ** (1 / (CUTOFF_GRID_STEPS - 1))
        steps = F.sequence(F.lit(0), F.lit(CUTOFF_GRID_STEPS - 1))
        return F.transform(steps, lambda step: self.lenient * F.pow(factor, step))

    def steps_passed(self) -> Column:
        """Return the index of the first cutoff the document fails, or the grid size if none."""
        return F.size(F.filter(self.ladder(), lambda cutoff: self.ratio() <= cutoff))


STANDARD_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 2.0, 0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.9, 0.15),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.5, 0.2),
    QualityRule("capitals", "n_capitals", "word_chars", 0.8, 0.1),
    QualityRule("digits", "n_digits", "word_chars", 0.8, 0.1),
    QualityRule("long_words", "word_chars", "n_words", 30.0, 7.0),
    QualityRule("short_words", "n_words", "word_chars", 0.8, 0.28),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A set of quality rules and the false rejection guarantee their cutoffs must meet.

    With probability ``confidence``, the combined rules reject at most ``max_false_rejection`` of
    the good texts that pass the base rules, simultaneously for all values of column ``stratum``.
    """

    rules: tuple[QualityRule, ...] = STANDARD_RULES
    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (
            self.rules
            and 0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
        ):
            raise ValueError(
                "a policy needs rules, a rate in (0, 1) and a confidence in (0.5, 1)"
            )


STANDARD_POLICY = QualityPolicy()


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the metrics, ``base_failed``, ``failed_rules`` and ``kept`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good, 0 bad). The base rules need no labels:
    they reject texts with fewer than 50 words, including null and empty ones, and texts with over
    half their words in repeated trigrams. A ratio equal to its cutoff passes. Null is a separate
    stratum, and a stratum with too few labels for the guarantee uses only the base rules.
    Duplicate rows get the same result and count once during calibration.
    """
    metrics = materialise_as_table(compute_quality_metrics(docs, policy.stratum))
    cutoffs = calibrate_cutoffs(metrics, labels, policy)
    return apply_cutoffs(metrics, cutoffs, policy.rules).drop("text_hash")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows of ``docs`` that pass `evaluate_quality`, preserving all columns.

    The corpus is neither shuffled nor copied. The first pass calibrates the cutoffs on the
    labelled documents, and the second filters all documents as they are read.
    """
    texts = docs.select(
        doc_id(), text().alias("text"), F.col(policy.stratum).alias("stratum")
    )
    labelled_docs, _ = split_by_bitmap_filter(
        texts, labels.select(doc_id()), ["doc_id"]
    )
    cutoffs = calibrate_cutoffs(
        compute_quality_metrics(labelled_docs, "stratum"), labels, policy
    )
    metrics = compute_quality_metrics(docs, policy.stratum, pack_row())
    return apply_cutoffs(metrics, cutoffs, policy.rules).filter("kept").select("row.*")


def compute_quality_metrics(
    docs: DataFrame, stratum_col: str, *extra_cols: Column
) -> DataFrame:
    """Return each document's key, ``stratum``, counts used by the rules, and ``base_failed``."""
    counts = F.inline(F.transform(F.array(split_words(text())), _compute_text_counts))
    is_too_short = F.col("n_words") < MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics = select_with_key(
        docs, F.col(stratum_col).cast("string").alias("stratum"), *extra_cols, counts
    )
    return metrics.withColumn("base_failed", is_too_short | is_repetitive)


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Calibrate a ``cutoff`` per ``rule`` for each ``stratum`` that can meet the guarantee.

    ``n_good`` counts the stratum's distinct good texts, and ``risk_bound`` is an upper bound on
    the combined false rejection rate of its rules.
    """
    rejection_counts = materialise_as_table(
        _count_rejections_by_step(metrics, labels, policy.rules)
    )
    n_strata = max(rejection_counts.select("stratum").distinct().count(), 1)
    risk_bound = binomial_upper_bound(
        F.col("good_rejected"), F.col("n_good"), (1 - policy.confidence) / n_strata
    )
    meets_target = F.col("bound") <= policy.max_false_rejection
    stratum_window = Window.partitionBy("stratum")
    valid_steps = (
        rejection_counts.withColumn(
            "bound", F.when(F.col("rule") == ANY_RULE, risk_bound)
        )
        .withColumn(
            "last_safe",
            F.max(F.when(meets_target, F.struct("step", "bound"))).over(stratum_window),
        )
        .filter(
            (F.col("rule") != ANY_RULE) & (F.col("step") <= F.col("last_safe.step"))
        )
    )

    gain = F.col("bad_rejected") - F.col("good_rejected")
    first_best_step = F.max_by("step", F.struct(gain, -F.col("step")))
    last_best_step = F.max_by("step", F.struct(gain, "step"))
    cutoffs = [
        F.when(F.col("rule") == rule.name, rule.ladder()[F.col("step")])
        for rule in policy.rules
    ]
    return (
        valid_steps.groupBy(
            "stratum", "rule", "n_good", F.col("last_safe.bound").alias("risk_bound")
        )
        # Use the midpoint of the tied best steps to leave a margin on both sides.
        .agg(((first_best_step + last_best_step) / 2).cast("int").alias("step")).select(
            "stratum",
            "rule",
            F.coalesce(*cutoffs).alias("cutoff"),
            "n_good",
            "risk_bound",
        )
    )


def apply_cutoffs(
    metrics: DataFrame,
    cutoffs: DataFrame,
    rules: tuple[QualityRule, ...] = STANDARD_RULES,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to ``metrics`` using the output of `calibrate_cutoffs`."""
    cutoff_map = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
    cutoffs_by_stratum = materialise_as_table(
        cutoffs.groupBy("stratum").agg(cutoff_map.alias("cutoffs"))
    )
    failed_rules = [
        F.when(rule.ratio() > F.col("cutoffs")[rule.name], rule.name) for rule in rules
    ]
    return (
        broadcast_or_skew_join(metrics, cutoffs_by_stratum, ["stratum"], "left")
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("cutoffs")
    )


def _compute_text_counts(words: Column) -> Column:
    lines = F.filter(
        F.split(text(), "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    # Strip common characters once so the three regex counts scan a much shorter string.
    uncommon_chars = F.regexp_replace(text(), "[a-z .,]+", "")

    def build_counts(parts: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(parts.unusual, F.lit(SYMBOLS)),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": let(
                window_hashes(words, REPEAT_WINDOW), _count_words_in_repeats
            ),
            "n_lines": F.size(parts.lines),
            "n_capitals": F.regexp_count(parts.unusual, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(parts.unusual, F.lit("[0-9]")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(
        F.struct(lines.alias("lines"), uncommon_chars.alias("unusual")), build_counts
    )


def _count_words_in_repeats(hashes: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting by hash makes duplicates adjacent."""

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.hash.isin(
                F.get(ngrams, index - 1).hash, F.get(ngrams, index + 1).hash
            )

        def get_word_positions(ngram: Column) -> Column:
            return F.array(*(ngram.start + offset for offset in range(REPEAT_WINDOW)))

        duplicates = F.filter(ngrams, is_duplicate)
        return F.size(
            F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
        )

    indexed_hashes = F.transform(
        hashes, lambda value, index: F.struct(value.alias("hash"), index.alias("start"))
    )
    has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(
        has_duplicates, let(F.sort_array(indexed_hashes), count_covered_words)
    ).otherwise(0)


def _count_rejections_by_step(
    metrics: DataFrame, labels: DataFrame, rules: tuple[QualityRule, ...]
) -> DataFrame:
    """Count good and bad texts rejected per stratum, rule (including `ANY_RULE`) and step."""
    rule_names = F.lit([*(rule.name for rule in rules), ANY_RULE])
    steps_passed = F.array(*(rule.steps_passed() for rule in rules))
    histogram = (
        metrics.filter(~F.col("base_failed"))
        .select("doc_id", "text_hash", "stratum", steps_passed.alias("passed"))
        .distinct()
        .join(clean_quality_labels(labels), "doc_id")
        # Deduplicate texts, since copies are not independent trials.
        .groupBy("stratum", "text_hash", "passed")
        .agg(F.max("quality").alias("quality"))
        .withColumn("passed", F.array_append("passed", F.array_min("passed")))
        .select(
            "stratum", "quality", F.explode(F.map_from_arrays(rule_names, "passed"))
        )
        .groupBy("stratum", F.col("key").alias("rule"), F.col("value").alias("passed"))
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )

    def count_rejected(label: str) -> Column:
        rejected_bins = F.filter(
            "bins", lambda hist_bin: hist_bin.passed <= F.col("step")
        )
        total = F.aggregate(
            rejected_bins[label], F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        return total.alias(f"{label}_rejected")

    return (
        histogram.groupBy("stratum", "rule")
        .agg(
            F.sum("good").alias("n_good"),
            F.collect_list(F.struct("passed", "good", "bad")).alias("bins"),
        )
        .withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(CUTOFF_GRID_STEPS - 1)))
        )
        .select(
            "stratum",
            "rule",
            "step",
            "n_good",
            count_rejected("good"),
            count_rejected("bad"),
        )
    )
