"""Ranks and running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hcplens.functions.columns import sum_columns
from hcplens.operators.joins import lookup_join
from hcplens.workspace import materialise


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies the row number limit before the shuffle, so even a very large group shuffles
    at most ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, treating null versions as oldest."""
    order_by = [F.desc_nulls_last(column) for column in version_cols]
    return top_n_per_group(df, keys, order_by, 1, "_recency").drop("_recency")


def with_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each amount's running total as ``<name>`` and its group total as ``<name>_overall``.

    Totals reset for each ``within`` group and include the current row; an amount of 1 gives a rank.
    ``order_by`` must be unique within a group, and amounts must not be null.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned
    evenly regardless of group size. Running totals are computed per partition, and groups that
    span several partitions are offset by their totals from the preceding ones.
    """
    # Range boundaries are sampled, so materialise to give both branches the same partitioning.
    partitioned_df = materialise(
        df.withColumns(dict(amounts))
        .repartitionByRange(*within, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    partition_keys = [*within, "_slice"]

    def sum_over_window(window: WindowSpec, prefix: str) -> list[Column]:
        return [F.sum(name).over(window).alias(prefix + name) for name in amounts]

    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Safe to broadcast: only a partition's first and last groups can span partitions, so there are
    # at most two rows per shuffle partition.
    offsets = F.broadcast(
        partitioned_df.groupBy(*partition_keys)
        .agg(*sum_columns(amounts))
        .select(
            *partition_keys,
            *sum_over_window(preceding_window, "_before_"),
            *sum_over_window(group_window, "_group_"),
            F.count("*").over(group_window).alias("_slices"),
        )
        .filter("_slices > 1")
    )

    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Repartition by ID, since hash partitioning would give some tasks several ranges and others none.
    local_totals = partitioned_df.repartitionById(
        partitioned_df.rdd.getNumPartitions() or 1, "_slice"
    ).select(
        "*",
        *sum_over_window(running_window, "_so_far_"),
        *sum_over_window(full_window, "_piece_"),
    )

    def get_running_total(name: str) -> Column:
        return (F.col(f"_so_far_{name}") + F.zeroifnull(f"_before_{name}")).alias(name)

    def get_group_total(name: str) -> Column:
        return F.coalesce(f"_group_{name}", f"_piece_{name}").alias(f"{name}_overall")

    return lookup_join(local_totals, offsets, partition_keys, "left").select(
        *df.columns, *map(get_running_total, amounts), *map(get_group_total, amounts)
    )
