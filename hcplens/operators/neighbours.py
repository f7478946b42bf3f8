"""Exact k-nearest-neighbour search for low-dimensional data, using only equi-joins.

Points are sorted along a space-filling curve so that consecutive points have a small bounding box.
These boxes form a tree with k points per leaf and eight children per parent. All queries traverse
the tree top-down together, with one join per level.

Each box uses one of its leaves as a witness: at least k points lie within the distance from a query
to that leaf's farthest corner. The smallest such upper bound is the query's search radius, and
boxes outside it are pruned. The radius tightens as the boxes get smaller, so a query visits few
boxes even if all points are far away.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hcplens.functions.linear import distance, length
from hcplens.functions.measures import integer_divide
from hcplens.operators.joins import broadcast_or_skew_join, skew_aware_join
from hcplens.operators.ordering import with_running_totals, top_n_per_group
from hcplens.workspace import materialise_as_table

FAN_OUT = 8

# Levels with at most this many boxes are broadcast in full; larger ones broadcast only hot boxes.
MAX_BROADCAST_BOXES = 100_000

_Z_ORDER_BITS = 62


def nearest_neighbours(
    queries: DataFrame, points: DataFrame, key: str, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Return ``(query, rank, point, distance)`` for the ``k`` points nearest to each query.

    Both inputs must have a unique ``key`` and finite ``coordinates``. Distance is Euclidean, and
    ties are broken by ascending key.
    """
    axes = range(len(coordinates))

    def select_coordinates(df: DataFrame, prefix: str) -> DataFrame:
        coord_cols = (F.col(name).cast("double") for name in coordinates)
        return df.select(key, *coord_cols).toDF(prefix, *_axis_names(prefix, axes))

    indexed_points = materialise_as_table(
        _assign_leaves(select_coordinates(points, "point"), axes, k)
    )
    boxes_per_level = [math.ceil(indexed_points.count() / k)]
    while boxes_per_level[-1] > FAN_OUT:
        boxes_per_level.append(math.ceil(boxes_per_level[-1] / FAN_OUT))
    boxes = materialise_as_table(
        _build_bounding_boxes(indexed_points, axes, k, len(boxes_per_level))
    )

    # Query rows are small but expensive to process, so Spark must not coalesce partitions by size.
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frontier = (
        select_coordinates(queries, "query")
        .repartition(num_partitions, "query")
        .withColumns({"box": F.lit(0).cast("bigint"), "radius": F.lit(math.inf)})
    )
    lower_bound, upper_bound = _distances_to_box(axes)
    for level, num_boxes in reversed(list(enumerate(boxes_per_level))):
        children = boxes.filter(F.col("level") == level)
        if num_boxes <= MAX_BROADCAST_BOXES:
            candidate_boxes = _expand_to_children(frontier).join(
                F.broadcast(children), "box"
            )
        else:
            candidate_boxes = skew_aware_join(
                _expand_to_children(materialise_as_table(frontier)), children, ["box"]
            )
        frontier = _prune_boxes(
            candidate_boxes.select(*frontier.columns, lower_bound, upper_bound)
        )

    # This join can be skewed: queries off to one side of all points reach the same few leaves.
    leaves = indexed_points.withColumnRenamed("leaf", "box")
    candidate_points = (
        broadcast_or_skew_join(materialise_as_table(frontier), leaves, ["box"])
        .withColumn(
            "distance",
            distance(_axis_columns("query", axes), _axis_columns("point", axes)),
        )
        .filter("distance <= radius")
    )
    nearest = top_n_per_group(
        candidate_points, ["query"], ["distance", "point"], k, "rank"
    )
    return nearest.select("query", "rank", "point", "distance")


def _assign_leaves(points: DataFrame, axes: range, k: int) -> DataFrame:
    """Assign points to leaves of size ``k`` in Z-order, which interleaves the coordinate bits."""
    coord_cols = _axis_names("point", axes)
    extent = points.agg(
        F.min(F.array_min(F.array(coord_cols))), F.max(F.array_max(F.array(coord_cols)))
    )
    low, high = (value or 0.0 for value in extent.first())
    bits = min(_Z_ORDER_BITS // len(axes), 31)
    scale = (2**bits - 1) / (high - low or 1.0)
    quantised_cols = {
        f"{name}_step": F.floor((F.col(name) - low) * scale) for name in coord_cols
    }

    def interleave_bits(acc: Column, position: Column) -> Column:
        for col_name in quantised_cols:
            acc = acc * 2 + F.getbit(col_name, position)
        return acc

    z_value = F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), F.lit(0).cast("bigint"), interleave_bits
    )
    # Among points with identical coordinates, only the k smallest keys can appear in the result.
    eligible = top_n_per_group(points, coord_cols, ["point"], k, "copy")
    encoded = eligible.withColumns(quantised_cols).select(
        *points.columns, z_value.alias("z")
    )
    ranked = with_running_totals(
        encoded, {"number": F.lit(1)}, order_by=["z", *coord_cols, "point"]
    )
    leaf = integer_divide(F.col("number") - 1, F.lit(k))
    return ranked.select(*points.columns, leaf.alias("leaf"))


def _build_bounding_boxes(
    points: DataFrame, axes: range, k: int, num_levels: int
) -> DataFrame:
    """Compute the bounds of each ``box`` per ``level``, and of its middle (witness) leaf if full."""
    low_cols = _axis_names("low", axes)
    high_cols = _axis_names("high", axes)
    coord_cols = _axis_names("point", axes)
    leaves = points.groupBy("leaf").agg(
        (F.count("*") == k).alias("is_full"),
        *(F.min(x).alias(bound) for x, bound in zip(coord_cols, low_cols)),
        *(F.max(x).alias(bound) for x, bound in zip(coord_cols, high_cols)),
    )
    leaf, span = F.col("leaf"), F.col("span")
    spans = F.lit([FAN_OUT**level for level in range(num_levels)])
    is_witness = F.col("is_full") & (leaf % span == F.floor(span / 2))
    return (
        leaves.select("*", F.posexplode(spans).alias("level", "span"))
        .groupBy("level", integer_divide(leaf, span).alias("box"))
        .agg(
            *(F.min(bound).alias(bound) for bound in low_cols),
            *(F.max(bound).alias(bound) for bound in high_cols),
            *(
                F.max(F.when(is_witness, F.col(x))).alias(f"witness_{x}")
                for x in low_cols + high_cols
            ),
        )
    )


def _distances_to_box(axes: range) -> tuple[Column, Column]:
    """Return a query's minimum distance to a box and maximum distance to the box's witness leaf."""
    query = _axis_columns("query", axes)
    box = zip(query, _axis_columns("low", axes), _axis_columns("high", axes))
    witness = zip(
        query, _axis_columns("witness_low", axes), _axis_columns("witness_high", axes)
    )
    return (
        length(
            [F.greatest(low - x, x - high, F.lit(0.0)) for x, low, high in box]
        ).alias("near"),
        length([F.greatest(x - low, high - x) for x, low, high in witness]).alias(
            "far"
        ),
    )


def _expand_to_children(frontier: DataFrame) -> DataFrame:
    children = frontier.withColumn("child", F.explode(F.lit(list(range(FAN_OUT)))))
    return children.withColumn("box", F.col("box") * FAN_OUT + F.col("child"))


def _prune_boxes(boxes: DataFrame) -> DataFrame:
    """Tighten each query's search radius and drop boxes that cannot contain a nearest neighbour."""
    return (
        boxes.filter("near <= radius")
        .withColumn(
            "radius", F.least("radius", F.min("far").over(Window.partitionBy("query")))
        )
        .filter("near <= radius")
        .drop("near", "far")
    )


def _axis_names(prefix: str, axes: range) -> list[str]:
    return [f"{prefix}{axis}" for axis in axes]


def _axis_columns(prefix: str, axes: range) -> list[Column]:
    return [F.col(name) for name in _axis_names(prefix, axes)]
