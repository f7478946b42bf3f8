"""Test license name matching against a brute-force search, and fuzzy matching of notices."""

import random
import re

from hcplens.llm.license_scan import scan_licenses
from hcplens.llm.license_templates import NOTICES
from hcplens.llm.queries import license_report
from hcplens.operators import joins
from hcplens.sources.tables import create_small_dataframe
from tests.llm.corpus import documents, edge_case_rows, generate_text, write_corpus
from tests.support import assert_same_rows, rows_of

BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
TEMPLATES_SCHEMA = "template string, label string, text string"


def tokenize_license_text(text):
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def expected_base_phrase_matches(doc_id, text):
    words = tokenize_license_text(text)
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, ",".join(labels)


def test_counts_every_license_name_occurrence(spark, tmp_path):
    rng = random.Random(8)
    terms = [
        "MIT",
        "mit",
        "MİT",
        "License",
        "license",
        "licenses",
        "Apache",
        "General Public",
    ]
    separators = ["é", " ", "-", "_\n", ", ", " ", ""]
    texts = [
        "".join(rng.choice(terms) + rng.choice(separators) for _ in range(30))
        for _ in range(80)
    ]
    texts += [
        "mit license " * 3000,
        "MIT",
        generate_text(rng, 50_000) + " Apache License",
    ]
    rows = [*enumerate(texts, 100), *edge_case_rows(), *[(None, "the MIT License")] * 2]
    report = license_report(spark, write_corpus(tmp_path, rows)).collect()
    assert_same_rows(
        [row[:6] for row in report],
        [expected_base_phrase_matches(*row[:2]) for row in rows],
    )
    assert all(
        row.labels == row.base_labels and row.score == (row.n_base > 0)
        for row in report
    )


def test_notice_matches_as_single_span_despite_word_edits(spark):
    rng = random.Random(9)
    notice = tokenize_license_text(NOTICES["mit"])
    filler = generate_text(rng, 10).split()
    edited = [
        *notice[:12],
        "very",
        "much",
        *notice[12:25],
        *notice[28:40],
        "tweak",
        *notice[41:],
    ]
    texts = {
        1: [*filler, *edited, *filler],
        2: [*filler, *notice, *notice],
        3: notice[4:],
        4: [*notice[:20], *generate_text(rng, 40).split()],
        5: rng.sample(notice, len(notice)),
        6: ["Licensed under CC BY-ND 4.0"],
    }
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    spans = {row.doc_id: row.spans for row in scan_licenses(docs).collect()}
    n_words = len(notice)
    assert {
        doc_id: [(s.label, s.first_word, s.end_word) for s in spans[doc_id]]
        for doc_id in spans
    } == {
        1: [("mit", 10, 10 + len(edited))],
        2: [("mit", 10, 10 + n_words), ("mit", 10 + n_words, 10 + 2 * n_words)],
        3: [("mit", 0, n_words - 4)],
        4: [],
        5: [],
        6: [("cc-by-nd", 2, 5)],
    }
    assert 0.8 < spans[1][0].similarity < spans[2][0].similarity == 1


def test_custom_templates_above_broadcast_threshold(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    suffix = " ".join(edge_case_rows()[4][1].split()[-12:])
    templates = [
        *[("one word", "a", "WORD")] * 2,
        ("ending", "b", suffix),
        (None, None, None),
    ]
    actual = scan_licenses(
        odd_docs, create_small_dataframe(spark, templates, TEMPLATES_SCHEMA)
    )
    labels = {4: ["a"], 5: ["b"]}
    expected = [(row[0], labels.get(row[0], [])) for row in edge_case_rows()]
    assert_same_rows(rows_of(actual.select("doc_id", "spans.label")), expected)


def test_empty_tables(spark, no_docs):
    assert scan_licenses(no_docs).collect() == []
    actual = scan_licenses(
        documents(spark, [(1, "MIT License")]),
        create_small_dataframe(spark, [], TEMPLATES_SCHEMA),
    )
    assert rows_of(actual) == [(1, 2, [])]
