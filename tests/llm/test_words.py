"""Test word hashing and size-bounded batching against pure-Python references."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hcplens.llm.batches import split_batches, map_texts
from hcplens.llm.words import Words, ngram_hashes
from tests.llm.corpus import split_words

TEXTS = st.lists(st.text("abß😀\x00 \n\t ", max_size=30), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(texts)
    expected = [word for text in texts for word in split_words(text)]
    actual = [
        "".join(map(chr, words.points[start:end]))
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == expected
    assert [end - start for start, end in words.word_ranges()] == [
        len(split_words(t)) for t in texts
    ]
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )
    bigrams = list(zip(actual, actual[1:]))
    hashes = ngram_hashes(words.hashes, 2)
    assert (
        len(set(zip(bigrams, hashes, strict=True)))
        == len(set(bigrams))
        == len(set(hashes))
    )


def test_split_batches_bounds_size_and_preserves_rows():
    texts = ["a" * 500] * 40 + ["b" * 9000] + [""] * 100
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], 2000)
    ]
    assert sum(batches, []) == texts
    assert all(
        sum(map(len, batch[:-1])) < 2000 and len(batch) <= 32 for batch in batches
    )


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        map_texts(corrupt_df, lambda texts: [texts], "seen string").first().seen
        == "a�b"
    )


def test_long_thue_morse_words_have_distinct_hashes():
    # The Thue-Morse word and its complement collide under any polynomial hash modulo 2**64.
    word, complement = (
        "".join(s[n.bit_count() % 2] for n in range(2048)) for s in ("ab", "ba")
    )
    word_hash, _, complement_hash, repeated_word_hash = Words(
        [word, f"x {complement} {word}"]
    ).hashes
    assert word_hash == repeated_word_hash != complement_hash
