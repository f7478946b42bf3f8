"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import duckdb
import numpy as np
import pytest

from hcplens.llm import tiles
from hcplens.llm.minhash import Similarity
from hcplens.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from hcplens.llm.queries import duplicate_groups
from hcplens.specs import spec_sql
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    padded,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, rows_of, lower_hot_key_thresholds


def brute_force_duplicate_groups(rows, shingle_size):
    def get_shingles(text):
        words = split_words(
            (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        )
        starts = range(max(len(words) - shingle_size + 1, 1 if words else 0))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingles = [get_shingles(row[1]) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for i in merged:
                groups[i] = merged
    member_ids = [{rows[i][0] for i in group} - {None} for group in groups]
    min_ids = [min(ids, default=None) for ids in member_ids]
    return [
        (row[0], len(s), min_id, row[0] == min_id)
        for row, s, min_id in zip(rows, shingles, min_ids)
    ]


def near_duplicate_texts():
    """Generate duplicates, variants of an omitted original, an edit chain and near-threshold pairs."""
    rng = random.Random(1)

    def mutate(words, n_edits):
        words = list(words)
        for position in rng.sample(range(len(words)), n_edits):
            words[position] = f"new{rng.random()}"
        return words

    original = generate_text(rng, 110).split()
    chain_tail = generate_text(rng, 100).split()
    texts = [mutate(original, rng.randint(1, 3)) for _ in range(70)]
    for _ in range(25):
        texts.append(chain_tail := mutate(chain_tail, rng.randint(1, 2)))
    for pair in range(20):
        words = [f"p{pair}w{n}" for n in range(55)]
        texts += [words[:44], words[: 54 + pair % 2]]
    shared_prefix = generate_text(rng, 60).split()
    texts += [
        shared_prefix + generate_text(rng, rng.randint(5, 40)).split()
        for _ in range(40)
    ]
    texts = [" ".join(words) for words in texts]
    texts += [generate_text(rng, 30)] * 90 + ["A  b\tC", "a b c", "a b", "É b", "é b"]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_groups_match_brute_force_across_tiles_and_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(tiles, "STRIP_BYTES", 12_000)
    lower_hot_key_thresholds(monkeypatch)
    rows = near_duplicate_texts() + edge_case_rows()
    actual = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = brute_force_duplicate_groups(rows, 5)
    assert 60 < sum(row[3] for row in expected) < 150
    assert_same_rows(rows_of(actual), expected)


def test_transitive_near_duplicates_form_one_group(spark):
    rng = random.Random(2)
    variants = [[f"w{position}" for position in range(100)]]
    for i in range(999):
        variant = list(rng.choice(variants))
        for position in rng.sample(range(100), 2):
            variant[position] = f"c{i}w{position}"
        variants.append(variant)
    rows = [(i, " ".join(words)) for i, words in enumerate(variants)]
    actual = rows_of(find_near_duplicate_groups(documents(spark, rows)))
    assert sum(row[3] for row in actual) == 1
    assert_same_rows(actual, brute_force_duplicate_groups(rows, 5))


def test_report_matches_sql_spec(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(spec_sql("duplicate_groups"))
    actual = duplicate_groups(spark, medium_dir)
    assert actual.columns == expected.columns
    assert_same_rows(rows_of(actual), expected.fetchall())


def test_deduplication_keeps_one_row_per_group(spark):
    rows = edge_case_rows()
    text = rows[4][1]
    duplicates = [
        (5, text + " more", "en"),
        (None, text, "en"),
        (50, text.upper(), "en"),
    ]
    docs = with_conflicting_columns(documents(spark, rows + duplicates))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = rows_of(deduplicated)
    assert sum(row[0] == 5 for row in actual) == 1
    assert_same_rows(
        *([row for row in records if row[0] != 5] for records in (actual, padded(rows)))
    )


def test_no_documents(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []


def test_collisions_at_the_threshold_are_binomial():
    similarity = Similarity(shingle_words=1)
    texts = [
        " ".join(f"{pair}w{n}" for n in range(k))
        for pair in range(2000)
        for k in (40, 50)
    ]
    signatures = similarity.sign(texts)[2]
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert np.mean(collisions) == pytest.approx(128 * 0.8, abs=0.4)
    assert np.var(collisions) == pytest.approx(128 * 0.8 * 0.2, rel=0.12)
    assert collisions.min() >= similarity.min_collisions


def test_rejects_too_few_coordinates_for_false_negative_rate():
    with pytest.raises(ValueError, match="coordinates"):
        Similarity(coordinates=4)
