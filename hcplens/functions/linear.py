"""Row-wise linear algebra, with vectors represented as short sequences of columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Vector = Iterable[Column | float]
Matrix = Sequence[Sequence[Column]]


def dot(left: Vector, right: Vector) -> Column:
    """Return the dot product of two vectors."""
    return sum((x * y for x, y in zip(left, right, strict=True)), F.lit(0.0))


def length(vector: Sequence[Column]) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return F.sqrt(dot(vector, vector))


def distance(left: Vector, right: Vector) -> Column:
    """Return the Euclidean distance between two points."""
    return length([x - y for x, y in zip(left, right, strict=True)])


def determinant(matrix: Matrix) -> Column:
    """Return the determinant of a 3x3 matrix."""
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def solve(matrix: Matrix, rhs: Sequence[Column]) -> list[Column]:
    """Solve the 3x3 system ``matrix @ x = rhs`` using Cramer's rule. Returns nulls if singular."""

    def substitute_rhs(col_idx: int) -> Matrix:
        return [
            [*row[:col_idx], value, *row[col_idx + 1 :]]
            for row, value in zip(matrix, rhs)
        ]

    det = determinant(matrix)
    return [
        F.try_divide(determinant(substitute_rhs(col_idx)), det) for col_idx in range(3)
    ]
