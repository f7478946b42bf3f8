"""Helpers for running NumPy code on text in Spark tasks, using size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough for a block's working arrays (about 40 bytes per character) to fit in CPU cache.
BLOCK_BYTES = 2**18
# Fixed per-row overhead, so that a block of empty texts is also bounded.
ROW_BYTES = 64

Batches = Iterable[pa.RecordBatch]


def split_batches(
    batches: Batches,
    target_bytes: int = BLOCK_BYTES,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` in the text ``columns``. Rows are never split."""
    for batch in batches:
        row_sizes = ROW_BYTES + sum(
            pc.binary_length(batch[name]).to_numpy() for name in columns
        )
        block_ids = (np.cumsum(row_sizes) - row_sizes) // target_bytes
        block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
        for start, end in pairwise([*block_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def sanitize_utf8(df: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 sequences in ``text`` so that Python can decode it."""
    return df.withColumn("text", F.make_valid_utf8("text"))


def map_texts(
    df: DataFrame,
    func: Callable[[list[str]], Sequence],
    output_ddl: str,
    keep_text: bool = False,
) -> DataFrame:
    """Apply ``func`` to lists of texts and append its results as the ``output_ddl`` columns.

    The ``text`` column is dropped unless ``keep_text`` is set.
    """
    drop_cols = [] if keep_text else ["text"]
    added_schema = StructType.fromDDL(output_ddl)
    arrow_fields = to_arrow_schema(added_schema)

    def map_partition(batches: Batches) -> Batches:
        for block in split_batches(batches):
            result = block.drop_columns(drop_cols)
            for field, values in zip(
                arrow_fields, func(block["text"].to_pylist()), strict=True
            ):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return sanitize_utf8(df).mapInArrow(
        map_partition, StructType([*df.drop(*drop_cols).schema, *added_schema])
    )


def sum_partitions(
    df: DataFrame, aggregate_partition: Callable[[Batches], np.ndarray], size: int
):
    """Sum the length-``size`` vectors that ``aggregate_partition`` returns for each partition.

    The sum runs in a shuffle, so the driver collects one vector regardless of the partition count.
    """

    def emit_nonzero_entries(batches: Batches) -> Batches:
        vector = aggregate_partition(batches).astype(np.float64).ravel()
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"place": indices, "value": vector[indices]})

    summed = (
        df.mapInArrow(emit_nonzero_entries, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    indices, values = summed.toArrow().columns
    total = np.zeros(size)
    total[indices.to_numpy()] = values.to_numpy()
    return total


def to_numpy_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of length-``width`` lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
