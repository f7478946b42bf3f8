"""Column expressions and keys for tables of documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hcplens.workspace import materialise_as_table

# What tells one document from another, even where ids are null or repeated.
KEY = ["doc_id", "text_hash"]
WHITE_SPACE = r"\x20\x09-\x0D"


def doc_id() -> Column:
    """The document's id as a long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """The document's text, empty if it is null."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def pack_row() -> Column:
    """All columns in the struct ``row``, where their names cannot clash with working columns."""
    return F.struct("*").alias("row")


def select_with_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """The `KEY` of each document, followed by ``columns``."""
    return docs.select(doc_id(), F.xxhash64(text()).alias("text_hash"), *columns)


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """The `KEY` and the text of each document."""
    return select_with_key(docs, text().alias("text"))


def with_row_id(rows: DataFrame) -> DataFrame:
    """``rows`` with a unique ``row_id``, stored so that a repeated task cannot change it."""
    return materialise_as_table(
        rows.withColumn("row_id", F.monotonically_increasing_id())
    )


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """One ``quality`` of 0 or 1 per id. Other values are ignored, and 1 wins a conflict."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.max(F.col("quality").cast("int")).alias("quality"))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A plain column can be inlined into the lambda of an array function, where it would be computed
    again for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_words(source: Column, separators: str = WHITE_SPACE) -> Column:
    """The runs of characters outside the regular-expression class ``separators``."""
    return F.array_remove(F.split(source, f"[{separators}]+"), "")


def window_hashes(words: Column, width: int) -> Column:
    """A 64-bit hash of every ``width`` consecutive words, in order. Bind ``words`` with `let`."""
    firsts = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    return F.transform(
        firsts,
        lambda word, at: F.xxhash64(word, *(words[at + n] for n in range(1, width))),
    )
