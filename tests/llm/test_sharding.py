"""Tests for shard balance, contiguous slot numbering and a small edge cut."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from rollbook.llm.queries import document_shards
from rollbook.llm.sharding import (
    ShardSettings,
    assign_balanced_shards,
    shard_documents,
    write_shards,
)
from tests.llm.prose import sort_by_repr, documents, generate_text
from tests.support import create_dataframe


def assert_balanced_and_contiguous(rows, num_shards: int, slack: float) -> None:
    mean_size = sum(row.size for row in rows) / num_shards
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_size) <= slack * mean_size


def shards_by_text(rows) -> dict[int, Counter]:
    shard_counts = defaultdict(Counter)
    for row in rows:
        shard_counts[row.text_crc32][row.shard] += 1
    return shard_counts


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, sample):
    rows = document_shards(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1000))
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    assert_balanced_and_contiguous(rows, 24, slack=0.01)
    assert all(len(shards) == 1 for shards in shards_by_text(rows).values())


def test_oversized_duplicate_group_fills_one_shard_and_overflows(
    spark, chance, at_scale
):
    texts = [generate_text(chance, chance.randint(1, 3)) for _ in range(600)]
    duplicate_text = generate_text(chance, 2)
    rows = list(enumerate([*texts, *[duplicate_text] * 300, None, "", "é" * 2000]))
    rows += [rows[0], (None, "no id"), (None, None)]
    actual = shard_documents(
        documents(spark, rows), ShardSettings(shards=8, max_rounds=2)
    ).collect()

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sort_by_repr(row[:3] for row in actual) == sort_by_repr(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert_balanced_and_contiguous(actual, 8, slack=0.015)
    capacity = sum(row.size for row in actual) / 8 / (len(duplicate_text.encode()) + 8)
    assert (
        max(shards_by_text(actual)[zlib.crc32(duplicate_text.encode())].values())
        > 0.9 * capacity
    )


def test_shards_stay_balanced_with_duplicate_rows_and_skewed_ids(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id:03d}") for doc_id in range(200)]
    rows += [rows[7]] * 300 + [(None, "text 007")] * 150
    rows += [(8, f"more {i:03d}") for i in range(150)]
    docs = documents(spark, rows)
    settings = ShardSettings(shards=8, max_rounds=1)
    actual = shard_documents(docs, settings).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert_balanced_and_contiguous(actual, 8, slack=0.01)

    write_shards(docs, str(tmp_path / "out"), settings)
    written = pq.read_table(tmp_path / "out").to_pylist()
    assert sort_by_repr(
        (row["doc_id"], zlib.crc32(row["text"].encode()), row["shard"])
        for row in written
    ) == sort_by_repr((row.doc_id, row.text_crc32, row.shard) for row in actual)


def test_full_shards_swap_nodes_to_colocate_communities(spark, chance):
    ids = chance.sample(range(10_000), 480)
    communities = [ids[start : start + 12] for start in range(0, 480, 12)]
    edges = [
        tuple(chance.sample(community, 2))
        for community in communities
        for _ in range(50)
    ]
    invalid_edges = [(ids[0], ids[0]), (ids[0], -1), (None, ids[1])]
    assignments_df = assign_balanced_shards(
        create_dataframe(
            spark, [(node, 1) for node in [*ids, None]], "node bigint, size bigint"
        ),
        create_dataframe(spark, edges + invalid_edges, "src bigint, dst bigint"),
        ShardSettings(shards=4, slack=0.05, max_rounds=5),
    )
    shard_by_node = dict(assignments_df.collect())
    assert shard_by_node.keys() == set(ids)
    assert all(114 <= size <= 126 for size in Counter(shard_by_node.values()).values())
    # Random assignment would cut three quarters of the edges.
    assert sum(
        shard_by_node[src] != shard_by_node[dst] for src, dst in edges
    ) < 0.2 * len(edges)


def test_writes_each_row_once_sorted_within_shards(spark, chance, tmp_path):
    rows = [
        (doc_id, f"text {doc_id % 90}") for doc_id in chance.sample(range(100), 100)
    ]
    write_shards(
        documents(spark, rows), str(tmp_path / "out"), ShardSettings(3, max_rounds=1)
    )
    shards = [
        pq.read_table(path).to_pylist() for path in (tmp_path / "out").glob("shard=*")
    ]
    written = [[(row["doc_id"], row["text"]) for row in shard] for shard in shards]
    assert [sorted(shard) == shard for shard in written] == [True] * 3
    assert sorted(row for shard in written for row in shard) == sorted(rows)
    assert shards[0][0]["node"] == "node"


def test_empty_input_produces_no_shards(spark):
    assert shard_documents(documents(spark, [])).count() == 0
