"""Small test corpora. All texts, labels and credentials are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hcplens.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "en": ["th", "er", "on", "an", "ing", "ed", "st", "ou"],
    "de": ["sch", "ein", "ung", "ver", "ü", "ß", "ge", "keit"],
    "fr": ["é", "eau", "ç", "ment", "oi", "aux", "è", "que"],
    "es": ["ción", "ñ", "ado", "ll", "rr", "í", "os", "ja"],
}
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "row_id",
        "text_hash",
        "words",
        "word",
        "node",
        "key",
        "item",
        "size",
        "rank",
    ),
    *(
        "kept",
        "score",
        "rate",
        "copies",
        "stratum",
        "quality",
        "domain",
        "matches",
        "spans",
    ),
    *(
        "n_words",
        "n_tokens",
        "shard",
        "slot",
        "_sieve_word",
        "_lookup_doc_id",
        "a.b",
        "c d",
    ),
)


def generate_text(rng, n_words, lang="en"):
    """Generate synthetic text in one language, where shorter words occur more frequently."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows():
    """Return rows covering nulls in each column, empty and long texts, and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 80)
    return [
        (1, None, "en"),
        (2, "", "en"),
        (3, " \t\r\n\v\f", None),
        (4, "word", "de"),
        (5, duplicate_text, "en"),
        (5, duplicate_text, "en"),
        (6, generate_text(rng, 70, "fr"), "fr"),
        (6, generate_text(rng, 70, "de"), "de"),
        (7, generate_text(rng, 120_000), "en"),
        (8, "x" * 300_000, "en"),
        (9, "İ K ǅ 😀 é \x00 \x1c\x85 日本語、です。", "xx"),
        (-(2**63), generate_text(rng, 60, "es"), None),
        (None, generate_text(rng, 60, "es"), "es"),
        (None, None, None),
    ]


def documents(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang])`` tuples."""
    return create_small_dataframe(
        spark, [(*row, "en")[:3] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(3)


def with_conflicting_columns(docs):
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def padded(rows):
    """Extend ``rows`` with the values that `with_conflicting_columns` adds."""
    return [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows]


def write_corpus(data_dir, rows, labels=(), benchmark=()):
    """Write the documents, labels and benchmark tables as Parquet and return the directory."""
    tables = {
        "documents": (
            [(*row, "en")[:3] for row in rows],
            {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
        ),
        "labels": (labels, {"doc_id": pa.int64(), "quality": pa.int32()}),
        "benchmark": (benchmark, {"item_id": pa.int64(), "text": pa.string()}),
    }
    Path(data_dir).mkdir(exist_ok=True)
    for name, (records, columns) in tables.items():
        row_dicts = [dict(zip(columns, record)) for record in records]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, pa.schema(columns)),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
