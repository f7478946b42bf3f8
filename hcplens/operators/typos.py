"""Exact similarity self-join for strings within edit distance 1, without an all-pairs comparison.

Two strings one edit apart become equal after deleting at most one character from each (symmetric
delete). Each distinct string is therefore indexed by itself and its single-deletion variants, and
only strings that share a variant are compared. Regardless of block size, a variant maps to at most
one string per position and alphabet character.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hcplens.operators.joins import skew_aware_join
from hcplens.workspace import materialise

ROWS_PER_CHUNK = 1000

_PAIR_COLUMNS = ("spelling_a", "spelling_b", "chunks_a", "chunks_b")


def find_pairs_within_one_edit(
    df: DataFrame,
    id_col: str,
    text_col: str,
    blocking_keys: Sequence[str],
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Return all row pairs that share ``blocking_keys`` and have text within edit distance 1.

    The output is ``(<id_col>_a, <id_col>_b, edit_distance)``, with the smaller ID first. ``id_col``
    must be unique. An edit inserts, deletes or substitutes one code point. Rows with the same text
    are salted into chunks, so the pairs for a very common string are spread across many tasks.
    """
    records = materialise(
        df.select(id_col, F.struct(*blocking_keys), text_col).toDF(
            "key", "block", "text"
        )
    )
    spellings = materialise(
        records.groupBy("block", "text").agg(
            F.min("key").alias("spelling"),
            F.count("*").alias("members"),
            F.ceil(F.count("*") / rows_per_chunk).alias("chunks"),
        )
    )
    exact_matches = spellings.filter("members > 1").select(
        "spelling", "spelling", "chunks", "chunks"
    )
    chunk_pairs = (
        exact_matches.toDF(*_PAIR_COLUMNS)
        .union(_find_similar_spellings(spellings))
        .withColumn("chunk_a", _explode_chunk_ids("chunks_a"))
        .withColumn("chunk_b", _explode_chunk_ids("chunks_b"))
    )
    salted = skew_aware_join(records, spellings, ["block", "text"]).select(
        "key", "spelling", F.pmod(F.xxhash64("key"), "chunks").alias("chunk")
    )
    return (
        chunk_pairs.join(_suffix_columns(salted, "a"), ["spelling_a", "chunk_a"])
        .join(_suffix_columns(salted, "b"), ["spelling_b", "chunk_b"])
        .filter("spelling_a != spelling_b OR key_a < key_b")
        .select(
            F.least("key_a", "key_b").alias(f"{id_col}_a"),
            F.greatest("key_a", "key_b").alias(f"{id_col}_b"),
            (F.col("spelling_a") != F.col("spelling_b"))
            .cast("int")
            .alias("edit_distance"),
        )
    )


def _find_similar_spellings(spellings: DataFrame) -> DataFrame:
    """Return pairs of distinct strings in the same block with an edit distance of exactly 1."""
    pos = F.col("gap")
    # Position length + 1 deletes nothing. A run of identical characters needs only one deletion.
    is_run_start = (pos == 1) | (
        F.substring("text", pos, 1) != F.substring("text", pos - 1, 1)
    )
    deletion_variant = F.overlay("text", F.lit(""), pos, 1)
    variants = (
        spellings.withColumn(
            "gap", F.explode(F.sequence(F.lit(1), F.length("text") + 1))
        )
        .filter(is_run_start)
        .select("spelling", F.xxhash64("block", deletion_variant).alias("variant"))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could pick a broadcast.
    candidates = (
        variants.withColumnRenamed("spelling", "spelling_a")
        .join(
            variants.withColumnRenamed("spelling", "spelling_b").hint("merge"),
            "variant",
        )
        .filter("spelling_a < spelling_b")
        .select("spelling_a", "spelling_b")
        .distinct()
    )
    return (
        candidates.join(_suffix_columns(spellings, "a"), "spelling_a")
        .join(_suffix_columns(spellings, "b"), "spelling_b")
        .filter("block_a = block_b")
        .filter(F.levenshtein("text_a", "text_b", threshold=1) == 1)
        .select(*_PAIR_COLUMNS)
    )


def _explode_chunk_ids(chunk_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(chunk_count_col) - 1))


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{column}_{suffix}" for column in df.columns))
