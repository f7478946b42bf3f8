"""Statistical tests of whether a string was sampled uniformly at random from its alphabet."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hcplens.llm.distributions import chi_squared_tail, normal_tail
from hcplens.llm.documents import let

# Alphabets of common key encodings, smallest first.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
# Don't infer a single-case encoding from letters alone, or any long word would look random.
LETTERS_ONLY_ENCODING = "base62"
CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[^a-zA-Z]")
# P-values are rounded up to a logarithmic grid so that ranks can be computed from bucket counts.
GRID_STEPS_PER_DECADE = 50
SMALLEST_P_VALUE = 1e-20


def run_randomness_tests(value: Column) -> Column:
    """Return a struct of the inferred ``encoding``, per-test p-values and combined ``p_value``.

    A small p-value is evidence against randomness. The tests are dependent, so they are combined
    with a Bonferroni correction. ``value`` must have at least two characters; the result is null
    if no encoding covers all its characters.
    """

    def run_tests(encoding: Column) -> Column:
        def to_centred_code(symbol: Column) -> Column:
            return F.position(symbol, encoding.alphabet) - (encoding.symbols + 1) / 2

        def compute_p_values(centred_codes: Column) -> Column:
            return F.struct(
                _symbol_uniformity_p_value(value, encoding).alias("p_symbols"),
                _class_uniformity_p_value(value, encoding).alias("p_classes"),
                _runs_p_value(centred_codes).alias("p_runs"),
                _serial_correlation_p_value(centred_codes, encoding.symbols).alias(
                    "p_serial"
                ),
            )

        def combine_p_values(p: Column) -> Column:
            p_values = [p.p_symbols, p.p_classes, p.p_runs, p.p_serial]
            p_value = F.least(len(p_values) * F.least(*p_values), F.lit(1.0))
            return p.withField("p_value", p_value).withField("encoding", encoding.label)

        results = let(
            F.transform(F.split(value, ""), to_centred_code), compute_p_values
        )
        return F.when(encoding.isNotNull(), let(results, combine_p_values))

    return let(_infer_encoding(value), run_tests)


def mark_structured(test_results: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Add a ``structured`` flag for strings the Benjamini-Hochberg procedure finds non-random.

    ``test_results`` has ``value_hash``, ``length``, ``encoding`` and ``p_value``. Test power grows
    with length, so each combination of encoding and log2 length bucket is a separate hypothesis
    family. Within a family, the expected fraction of distinct flagged strings that are actually
    random is at most ``false_discovery_rate``. Rows with a null p-value are not flagged.
    """
    neg_log_p = -F.log10(F.greatest("p_value", F.lit(SMALLEST_P_VALUE)))
    bucketed = test_results.withColumns(
        {
            "band": F.floor(F.log2("length")),
            "grade": F.when(
                F.col("p_value").isNotNull(), F.floor(neg_log_p * GRID_STEPS_PER_DECADE)
            ),
        }
    )
    family_window = Window.partitionBy("encoding", "band")
    rank = F.sum("strings").over(family_window.orderBy(F.desc("grade")))
    critical_value = false_discovery_rate * rank / F.sum("strings").over(family_window)
    # Small enough to broadcast: at most one row per encoding and length bucket.
    thresholds = F.broadcast(
        bucketed.filter(F.col("grade").isNotNull())
        .groupBy("encoding", "band", "grade")
        .agg(F.count_distinct("value_hash").alias("strings"))
        .withColumn("limit", critical_value)
        .filter(F.pow(10.0, -F.col("grade") / GRID_STEPS_PER_DECADE) <= F.col("limit"))
        .groupBy("encoding", "band")
        .agg(F.min("grade").alias("least_grade"))
    )
    is_structured = F.coalesce(F.col("grade") >= F.col("least_grade"), F.lit(False))
    return bucketed.join(thresholds, ["encoding", "band"], "left").select(
        *test_results.columns, is_structured.alias("structured")
    )


def _infer_encoding(value: Column) -> Column:
    """Return metadata for the smallest encoding that covers ``value`` (base62 if letters only)."""

    def build_metadata(label: str) -> Column:
        alphabet = ENCODINGS[label]
        class_shares = [
            len(re.findall(regex, alphabet)) / len(alphabet)
            for regex in CHARACTER_CLASSES
        ]
        return F.struct(
            F.lit(label).alias("label"),
            F.lit(alphabet).alias("alphabet"),
            F.lit(float(len(alphabet))).alias("symbols"),
            F.lit(class_shares).alias("class_shares"),
        )

    encoding = F.when(value.rlike("^[a-zA-Z]+$"), build_metadata(LETTERS_ONLY_ENCODING))
    for label, alphabet in ENCODINGS.items():
        encoding = encoding.when(value.rlike(f"^[{alphabet}]+$"), build_metadata(label))
    return encoding


def _symbol_uniformity_p_value(value: Column, encoding: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test that all symbols are equally likely.

    Keys are often shorter than their alphabet, so the usual asymptotic distribution does not hold.
    Instead, use a chi-squared distribution matched to the statistic's exact mean, variance and
    skewness.
    """

    def compute_p_value(n: Column) -> Column:
        m = encoding.symbols
        sum_squared_counts = F.aggregate(
            F.split(encoding.alphabet, ""),
            F.lit(0.0),
            lambda acc, symbol: acc
            + (n - F.octet_length(F.replace(value, symbol))) ** 2,
        )
        variance = 2 * (m - 1) * (n - 1) / n
        third_moment = 4 * (m - 1) * (n - 1) * (m + 2 * n - 6) / n**2
        dof = 8 * variance**3 / third_moment**2
        centred_statistic = m * sum_squared_counts / n - n - (m - 1)
        return chi_squared_tail(
            dof + centred_statistic * F.sqrt(2 * dof / variance), dof
        )

    return let(F.octet_length(value).cast("double"), compute_p_value)


def _class_uniformity_p_value(value: Column, encoding: Column) -> Column:
    """Return the chi-squared p-value with symbols grouped into lowercase, uppercase and other."""
    counts = F.array(
        *(F.regexp_count(value, F.lit(regex)) for regex in CHARACTER_CLASSES)
    )

    def compute_term(observed: Column, share: Column) -> Column:
        expected = share * F.octet_length(value)
        return F.when(share > 0, (observed - expected) ** 2 / expected)

    def compute_p_value(terms: Column) -> Column:
        statistic = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
        dof = F.size(terms) - 1
        return F.when(dof > 0, chi_squared_tail(statistic, dof)).otherwise(1.0)

    return let(
        F.array_compact(F.zip_with(counts, encoding.class_shares, compute_term)),
        compute_p_value,
    )


def _runs_p_value(centred_codes: Column) -> Column:
    """Return the runs test p-value. Random strings switch alphabet halves with probability 0.5."""
    n_pairs = F.size(centred_codes) - 1
    sign_changes = F.size(
        F.filter(_adjacent_products(centred_codes), lambda product: product < 0)
    )
    deviation = F.greatest(F.abs(sign_changes - n_pairs / 2) - 0.5, F.lit(0.0))
    return 2 * normal_tail(deviation / F.sqrt(n_pairs / 4))


def _serial_correlation_p_value(centred_codes: Column, alphabet_size: Column) -> Column:
    """Return the p-value for lag-1 autocorrelation of the symbols' alphabet positions."""
    total = F.aggregate(
        _adjacent_products(centred_codes), F.lit(0.0), lambda acc, x: acc + x
    )
    variance = (alphabet_size**2 - 1) / 12
    return 2 * normal_tail(F.abs(total) / variance / F.sqrt(F.size(centred_codes) - 1))


def _adjacent_products(centred_codes: Column) -> Column:
    next_codes = F.slice(centred_codes, 2, F.size(centred_codes))
    return F.transform(
        next_codes, lambda next_code, index: next_code * centred_codes[index]
    )
