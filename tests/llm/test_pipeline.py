"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

import random

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_removes_its_injected_bad_rows(spark, tmp_path):
    rng = random.Random(18)
    langs = rng.choices(["en", "de", "fr", "es"], [7, 1, 1, 1], k=500)
    clean = [
        (n, generate_text(rng, 100, lang), lang) for n, lang in enumerate(langs, 100)
    ]
    benchmark_item = generate_text(rng, 20)
    # Synthetic bad records, keyed by the stage that should remove them.
    bad_rows = {
        "quality_rules": [
            (n, generate_text(rng, 90).replace(" ", "### "), "en")
            for n in range(700, 720)
        ],
        "near_duplicates": [
            (800, clean[0][1], "en"),
            (801, clean[1][1] + " indeed", None),
        ],
        "decontamination": [
            (900, f"{generate_text(rng, 60)} {benchmark_item.title()}", "en")
        ],
    }
    labels = [(row[0], 1) for row in clean] + [(n, 0) for n in range(700, 710)]
    data_dir = write_corpus(tmp_path / "in", [], labels, [(1, benchmark_item)])
    docs = with_conflicting_columns(
        documents(spark, sum(bad_rows.values(), clean + edge_case_rows()))
    )
    docs.write.parquet(f"{data_dir}/documents.parquet", mode="overwrite")

    result = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()

    expected_ids = {row[0] for rows in (clean, *bad_rows.values()) for row in rows}
    for stage, rows in bad_rows.items():
        stage_output = spark.read.parquet(f"{tmp_path}/out/{stage}")
        expected_ids -= {row[0] for row in rows}
        assert stage_output.columns == docs.columns
        assert sorted(
            row.doc_id for row in stage_output.filter("doc_id >= 100").collect()
        ) == sorted(expected_ids)

    mixed = spark.read.parquet(f"{tmp_path}/out/mixing")
    assert mixed.columns == docs.columns and mixed.count() == len(result)
    assert len({(row.doc_id, row.text) for row in result}) == len(result)
    assert len({(row.shard, row.slot) for row in result}) == len(result)
    assert sum(row.lang == "en" for row in result) < langs.count("en") / 2
    assert sum(row.lang == "de" for row in result) > langs.count("de") / 2


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (
        result.columns == ["doc_id", "text", "lang", "shard", "slot"]
        and result.isEmpty()
    )
