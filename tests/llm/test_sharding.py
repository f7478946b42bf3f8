"""Test Karmarkar-Karp differencing against a reference, and shard balance and ordering."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from hcplens.llm import sharding
from hcplens.llm.queries import shard_manifest
from hcplens.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    shard_documents,
    write_shards,
)
from tests.llm.corpus import documents, edge_case_rows, write_corpus
from tests.support import assert_same_rows, rows_of


def reference_partition_totals(sizes, n_partitions):
    partitions = [[size] + [0] * (n_partitions - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda totals: totals[0] - totals[-1])
        first, second = partitions.pop(), partitions.pop()
        partitions.append(sorted(map(sum, zip(first, reversed(second))), reverse=True))
    return partitions[0]


def compute_partition_totals(sizes, n_partitions):
    assignments = partition_by_differencing(sizes, n_partitions)
    return [
        sum(size for size, partition_id in zip(sizes, assignments) if partition_id == i)
        for i in range(n_partitions)
    ]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.integers(0, 10**6), st.integers(1, 40), st.integers(1, 6))
def test_differencing_matches_reference(seed, n_items, n_partitions):
    sizes = random.Random(seed).sample(range(1, 10**15), n_items)
    assert compute_partition_totals(sizes, n_partitions) == reference_partition_totals(
        sizes, n_partitions
    )


def test_differencing_outperforms_greedy_and_balances_equal_sizes():
    assert compute_partition_totals([8, 7, 6, 5, 4], 2) == [16, 14]
    assert compute_partition_totals([1] * 10, 4) == [3, 3, 2, 2]


def test_multilevel_bundling_balances_shards_with_large_duplicate_group(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "ITEMS_PER_BUNDLE", 4)
    rng = random.Random(17)
    texts = [f"{n} " + "x" * int(rng.lognormvariate(4, 1)) for n in range(2000)] + [
        "y" * 50
    ] * 1000
    assignments = assign_shards(documents(spark, list(enumerate(texts))), 4).collect()
    shard_sizes = Counter()
    for row in assignments:
        shard_sizes[row.shard] += row.size
    assert len(assignments) == len(texts) and set(shard_sizes) == set(range(4))
    assert max(shard_sizes.values()) <= 1.002 * min(shard_sizes.values())
    assert len({row.shard for row in assignments if row.doc_id >= 2000}) == 1
    assert_contiguous_slots(assignments)


def test_manifest_handles_edge_case_rows(spark, tmp_path):
    manifest = shard_manifest(spark, write_corpus(tmp_path, edge_case_rows())).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in edge_case_rows()]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert_same_rows([row[:4] for row in manifest], expected)
    assert len({(row.text_crc32, row.shard) for row in manifest}) == len(
        {row[2] for row in expected}
    )
    assert {row.shard for row in manifest} == set(range(8))
    assert_contiguous_slots(manifest)


def test_written_shards_contain_all_rows_in_slot_order(odd_docs, tmp_path):
    sharded_df = shard_documents(odd_docs, 3)
    assert sharded_df.columns == odd_docs.columns
    write_shards(sharded_df, f"{tmp_path}/out")
    written_rows = []
    for shard_dir in tmp_path.glob("out/shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_rows += [
            (row["doc_id"], row["text"], row["lang"], row["a.b"]) for row in rows
        ]
    assert_same_rows(written_rows, [(*row, "mine") for row in edge_case_rows()])


def test_fewer_documents_than_shards(spark, no_docs):
    assert assign_shards(no_docs, 8).collect() == []
    assert rows_of(assign_shards(documents(spark, [(1, "")]), 8)) == [(1, 1, 0, 0, 0)]
