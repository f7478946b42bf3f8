"""Skew-aware joins and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hcplens.functions.columns import all_of

# Row count at which a key is considered hot. The sample fraction and the cap on hot keys (which
# bounds the broadcast size) affect only the query plan, not the results.
HOT_KEY_ROWS = 100_000
COUNTED_SHARE = 0.001
MAX_HOT_KEYS = 1000
MAX_BROADCAST_BYTES = 16 * 2**20
# Number of 64-bit words in the bitmap filter, which also caps the rows it broadcasts.
SIEVE_WORDS = 2**20


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Detect hot keys by sampling and return their hashes for use with `lookup_join`."""
    counts = (
        rows.select(*keys)
        .sample(fraction=COUNTED_SHARE, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * COUNTED_SHARE)
    )
    return [row.key_hash for row in counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] = (),
    shuffle: bool = False,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup_df``, which has one row per join key.

    ``how`` is ``inner`` or one of the left join types. Key comparison is null-safe.

    Rows with ``hot`` keys (see `hot_keys`) avoid a shuffle: the few matching lookup rows are
    broadcast instead. Both inputs are then scanned twice, once for hot keys and once for the rest.

    Remaining skew is left to adaptive query execution, which can split a skewed partition only if
    both sides come directly from a shuffle. A plain equi-join would not reshuffle a table that was
    just aggregated by ``keys``, but the null-safe join used here does.

    ``shuffle`` disables broadcasting regardless of estimated size. Iterative jobs need this to
    avoid rebuilding a hash table on a single node in every iteration. Hot keys are salted instead:
    their distinct rows are spread across partitions, the matching lookup rows are replicated, and
    both inputs are scanned once.
    """
    if hot:
        _require_same_types(rows, lookup_df, keys)
        is_hot = F.xxhash64(*keys).isin(list(hot))
        if shuffle:
            return _salted_join(rows, lookup_df, keys, how, is_hot)
        cold_rows = lookup_join(rows.filter(~is_hot), lookup_df, keys, how)
        hot_rows = lookup_join(
            rows.filter(is_hot), F.broadcast(lookup_df.filter(is_hot)), keys, how
        )
        return cold_rows.union(hot_rows)
    if shuffle:
        lookup_df = lookup_df.hint("merge")
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = all_of(F.equal_null(key, alias) for key, alias in aliases.items())
    return rows.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, is_hot: Column
) -> DataFrame:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(is_hot, num_partitions).otherwise(1)
    # Use a deterministic salt so that a retried task sends each row to the same partition.
    salted_df = rows.withColumn("_salt", F.pmod(F.hash("*"), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(
        salted_df, replicated_df, [*keys, "_salt"], how, shuffle=True
    ).drop("_salt")


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` with automatic hot key detection, which costs an extra scan of ``rows``."""
    return lookup_join(rows, lookup_df, keys, how, hot_keys(rows, keys))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Triggers a Spark job to measure it."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_or_skew_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, otherwise `skew_aware_join`."""
    if is_broadcastable(lookup_df):
        return lookup_join(rows, F.broadcast(lookup_df), keys, how)
    return skew_aware_join(rows, lookup_df, keys, how)


def split_by_bitmap_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``lookup_df``.

    ``rows`` is checked against a broadcast bitmap of the lookup key hashes, so it is not shuffled.
    The bitmap has a fixed maximum size, so the false positive rate grows with the number of keys.
    """
    _require_same_types(rows, lookup_df, keys)
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(SIEVE_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        lookup_df.groupBy(word_index.alias("_sieve_word")).agg(
            F.bit_or(mask).alias("_sieve_bits")
        )
    )
    is_set = (word_index == F.col("_sieve_word")) & (
        mask.bitwiseAND(F.col("_sieve_bits")) != 0
    )
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def pick(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join with a bitmap prefilter, reducing the shuffle of wide ``rows`` when few match."""
    return lookup_join(
        split_by_bitmap_filter(rows, lookup_df, keys)[0], lookup_df, keys
    )


def prefiltered_anti_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``lookup_df``, shuffling only possible matches."""
    candidates_df, unmatched_df = split_by_bitmap_filter(rows, lookup_df, keys)
    return unmatched_df.union(
        lookup_join(candidates_df, lookup_df.select(*keys), keys, "left_anti")
    )


def _require_same_types(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> None:
    if rows.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"{list(keys)} must have the same types on both sides to hash alike"
        )


def left_join_all(
    base_df: DataFrame, keys: str | list[str], *lookup_dfs: DataFrame
) -> DataFrame:
    """Left-join DataFrames with one row per key, reusing the shuffles from their aggregations."""
    return reduce(lambda acc, df: acc.join(df, keys, "left"), lookup_dfs, base_df)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
