"""Test secret spans against reference regexes, and the power and type I error of randomness tests.

All keys, tokens and passwords in this file are synthetic test data.
"""

import hashlib
import random
import re
from itertools import accumulate
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from hcplens.llm.distributions import chi_squared_tail, normal_tail
from hcplens.llm.queries import secret_report
from hcplens.llm.randomness import ENCODINGS, mark_structured, run_randomness_tests
from hcplens.llm.secret_scan import scan_secrets
from hcplens.sources.tables import create_small_dataframe
from tests.llm.corpus import documents, edge_case_rows, write_corpus
from tests.support import assert_same_rows, rows_of

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}


def expected_secret_spans(text):
    matches = sorted(
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def compute_p_values(spark, values):
    values_df = create_small_dataframe(
        spark, [(value,) for value in values], "value string"
    )
    return (
        values_df.select(run_randomness_tests(F.col("value")).alias("tests"))
        .select("tests.*")
        .collect()
    )


def test_known_pattern_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(10)
    fragments = [
        "token",
        "API_KEY",
        "apiKey",
        "ſecret",
        "toKen",
        "secret",
        "passwd",
        "=",
        " : ",
        "'",
    ]
    fragments += [
        "=",
        " ",
        "\n",
        "😀",
        "abc",
        "1234567",
        "AKIA",
        "ABCDEF",
        "0123456789abcdef",
    ]
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(150)]
    texts += [
        "token=secret = abcdefgh",
        "a" * 31,
        "a" * 32,
        "AKIA" + "B" * 11,
        "AKIA" + "B" * 12,
    ]
    rows = [
        *enumerate([*texts, "token=12345678 " * 5000], 100),
        *edge_case_rows(),
        *[(0, texts[0])] * 2,
    ]

    def expected_report_row(doc_id, text):
        spans = expected_secret_spans(text)
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in SECRET_PATTERNS
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            spans,
        )

    report = secret_report(spark, write_corpus(tmp_path, rows)).collect()
    actual = [
        (*row[:5], re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
        for row in report
    ]
    assert_same_rows(actual, [expected_report_row(*row[:2]) for row in rows])


def test_reports_full_assignment_and_redacts_only_value(spark, tmp_path):
    # Synthetic credentials. The password is below the minimum length, though its full assignment is not.
    rows = [(1, f'😀 Token = "{"a" * 32}" password=1234567 secret:12345678')]
    (report,) = secret_report(spark, write_corpus(tmp_path, rows)).collect()
    expected_spans = "assign:2:43,hex:11:43,assign:62:77"
    assert report[:6] == (
        1,
        2,
        0,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )

    redaction_spans = [
        span[:3] for span in scan_secrets(documents(spark, rows)).first().spans
    ]
    assert redaction_spans == [(11, 43, "assign"), (11, 43, "hex"), (69, 77, "assign")]


def test_flags_random_keys_but_not_structured_strings(spark):
    rng = random.Random(11)
    keys = [
        "".join(rng.choices(ENCODINGS[name], k=40))
        for name in ENCODINGS
        for _ in range(20)
    ]
    non_secrets = [
        "getUserAccountBalanceForCurrentSession",
        "internationalisationally",
        "src/main/resources/application",
        "THE_MAXIMUM_NUMBER_OF_RETRIES",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "00000000000000000000000001",
        "-" * 30,
    ]
    docs_df = documents(
        spark, [(n, f"é {value}.") for n, value in enumerate(keys + non_secrets)]
    )
    spans_by_doc = {row.doc_id: row.spans for row in scan_secrets(docs_df).collect()}
    flagged = {
        n: (s.start, s.end)
        for n in spans_by_doc
        for s in spans_by_doc[n]
        if s.kind == "random"
    }
    assert max(flagged) < len(keys) and len(flagged) >= 0.98 * len(keys)
    assert set(flagged.values()) == {(2, 42)}


def test_detects_keys_embedded_in_mixed_alphabet_strings(spark):
    # Synthetic keys.
    url_key = "q7Xk2-Vb9LmZ4tRw_8HcJ1sNfY6dGp3A"
    key = "Tz5/hB8nK2+wQe7LxC4vR9jMa1UyF6gD"
    overlapping_key = "k3+Zr8Wm1QxT6bLc9VhJ4sNe7Yd2GpA5-uF"
    doc_fragments = [
        ["é hooks/123/", url_key, ""],
        # The middle key's suffix plus "/edit" also forms a random-looking base64 substring.
        ["sk_live_", key, " and a/b_c/", f"{url_key}/edit", " then ", key, "."],
        ["see ", overlapping_key, " or ", url_key, ""],
        [
            "src/main/resources/application_settings/THE_MAXIMUM_NUMBER_OF_RETRIES ",
            key,
            "",
        ],
    ]
    docs_df = documents(
        spark, [(n, "".join(fragments)) for n, fragments in enumerate(doc_fragments)]
    )
    actual = [
        [(s.start, s.end) for s in row.spans]
        for row in sorted(scan_secrets(docs_df).collect())
    ]
    end_offsets = [list(accumulate(map(len, fragments))) for fragments in doc_fragments]
    assert actual == [list(zip(offsets[::2], offsets[1::2])) for offsets in end_offsets]


def test_type_i_error_rate_is_within_significance_level(spark):
    rng = random.Random(12)
    alphabets = [ENCODINGS[name] for name in ("hex", "base62", "base64")] * 1000
    results = compute_p_values(
        spark, ["".join(rng.choices(a, k=rng.randint(24, 64))) for a in alphabets]
    )
    for name in ("p_symbols", "p_classes", "p_runs", "p_serial", "p_value"):
        assert sum(row[name] <= 0.05 for row in results) <= 0.065 * len(results)


def test_each_randomness_test_detects_its_target_pattern(spark):
    skewed = ["1f1ff11f11ff1f11f1ff", "thequickbrownfxjmpsvlazydg"]
    ordered = ["08192a3b4c5d6e7f" * 2, "0123456789" * 6]
    symbols, classes, runs, serial = compute_p_values(spark, skewed + ordered)
    assert (symbols.encoding, classes.encoding, serial.encoding) == (
        "hex",
        "base62",
        "decimal",
    )
    assert (
        max(symbols.p_symbols, classes.p_classes, runs.p_runs, serial.p_serial) < 0.001
    )
    assert min(classes.p_symbols, runs.p_symbols, serial.p_symbols) > 0.5


def test_fdr_step_up_is_applied_per_length_bucket(spark):
    short_cases = [(20, p) for p in (0.019, 0.035, 0.037, 0.5, 0.9)]
    long_cases = [(64, p) for p in (0.037, 0.4, 0.6, None)]
    rows = [
        (n, length, "hex", p) for n, (length, p) in enumerate(short_cases + long_cases)
    ]
    schema = "value_hash long, length int, encoding string, p_value double"
    marked_df = mark_structured(
        create_small_dataframe(spark, rows + [rows[4]] * 50, schema), 0.07
    )
    assert sorted(
        row.value_hash for row in marked_df.filter("structured").collect()
    ) == [0, 1, 2]


def test_tail_probabilities(spark):
    z_scores = [-3.0, 0.0, 1.0, 4.0]
    tail_cols = [normal_tail(F.lit(z)) for z in z_scores] + [
        chi_squared_tail(F.lit(25.0), F.lit(15))
    ]
    *normal, chi_squared = spark.range(1).select(*tail_cols).first()
    assert normal == pytest.approx(
        [1 - NormalDist().cdf(z) for z in z_scores], abs=1e-7
    )
    assert chi_squared == pytest.approx(0.05, abs=0.001)


def test_handles_column_name_collisions_and_empty_corpus(odd_docs, no_docs):
    assert_same_rows(
        rows_of(scan_secrets(odd_docs)), [(row[0], []) for row in edge_case_rows()]
    )
    assert scan_secrets(no_docs).collect() == []
