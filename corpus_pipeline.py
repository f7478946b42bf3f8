"""Five-stage pipeline that turns raw documents into balanced training shards.

The data directory contains ``documents`` (``doc_id``, ``text``, ``lang`` and any other columns),
``labels`` (``doc_id``, ``quality``) and ``benchmark`` (``item_id``, ``text``). Each stage reads the
full output of the previous stage and passes its columns through unchanged, regardless of their
names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hcplens.llm.decontamination import drop_contaminated
from hcplens.llm.mixing import Mixture, plan_mixture, resample
from hcplens.llm.near_duplicates import drop_near_duplicates
from hcplens.llm.quality_rules import drop_low_quality
from hcplens.llm.queries import (
    LANGUAGE_WEIGHTS,
    SHARDS,
    language_examples,
    read_corpus_table,
)
from hcplens.llm.sharding import shard_documents
from hcplens.workspace import new_run_dir

# Upsampling would reintroduce the duplicates removed by the deduplication stage.
MIXTURE = Mixture(LANGUAGE_WEIGHTS, max_rate=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null or empty text. Duplicates are kept."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates.

    Null ids sort last. Texts with no words are not treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of id. Empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest sample without replacement that matches the target language mix.

    A missing language is inferred from the text, and documents with no words are never sampled.
    Duplicate rows are kept or dropped together.
    """
    return resample(docs, plan_mixture(docs, language_examples(docs), MIXTURE))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, overwriting any columns with those names."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all `STAGES` on ``documents`` and return the output of the final stage.

    Each stage writes Parquet to a new subdirectory of ``output_dir``, which the next stage reads.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_run_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs
