"""Test bin completion against exhaustive search, and that sequence packing is lossless."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from rollbook.llm.encoding import Encoder
from rollbook.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack,
    tokenizer_file,
)
from rollbook.llm.queries import packed_sequences
from rollbook.llm.texts import BATCH_BYTES_SETTING, CHUNK_BYTES
from tests.llm.prose import sort_by_repr, documents, generate_text


def expected_chunks(rows, vocabulary: str, max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    chunks = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), max_tokens)):
            chunk_tokens = np.array(ids[start : start + max_tokens], "<u4")
            chunks.append(
                (doc_id, chunk_index, start, len(chunk_tokens), chunk_tokens.tobytes())
            )
    return sort_by_repr(chunks)


def collect_contiguous_sequences(packed, max_tokens: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for chunk in sorted(packed, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.length <= max_tokens
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    best = [(0, capacity)]
    for mask in range(1, 1 << len(sizes)):
        candidates = [
            (*best[mask ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if mask >> i & 1
        ]
        best.append(
            min(
                (n, f + s) if f + s <= capacity else (n + 1, s)
                for n, f, s in candidates
            )
        )
    return best[-1][0]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30) | st.integers(5, 15), max_size=11))
def test_bin_completion_is_optimal(sizes):
    bins = complete_bins(sizes, 30, max_fillings=10**6)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(sum(items) <= 30 for items in bins)
    assert bin_count_lower_bound(sizes, 30) <= len(bins) == optimal_bin_count(sizes, 30)


def test_bin_completion_beats_best_fit_on_its_worst_case():
    sizes = [51, 27, 26, 23, 23] * 600
    assert len(best_fit_decreasing(sizes, 100)) == 1100
    assert len(complete_bins(sizes, 100, max_fillings=0)) == 900


def test_rejects_size_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="between 1 and 10"):
        complete_bins([4, 11], 10, max_fillings=5)


def test_per_word_encoding_matches_tokenizer_across_unicode(chance):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encoder = Encoder(tokenizer.to_str())
    fragments = [
        *"aStT'.<|>!5 \n\u0301\u1100\u1161ΣİßẞǅÉ",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for code_point in [*range(0xD800), *range(0xE000, 0x20000, 7)]:
        context = [
            "".join(chance.choices(fragments, k=chance.randint(0, 3))) for _ in range(2)
        ]
        text = chr(code_point).join(context)
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()) == np.array(ids, "<u4").tobytes(), ascii(
            text
        )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_contain_exactly_the_input_tokens(spark, chance, vocabulary):
    texts = [generate_text(chance, chance.randint(1, 4)) for _ in range(60)]
    texts += [
        generate_text(chance, 600),
        "a " * 62 + "a",
        "a " * 63 + "a",
        None,
        "",
        " \n",
    ]
    texts.append("ΟΔΟΣ é \u0301x\xa0y\x1cz <|endoftext|>it's 🎓\x85İ")
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    chunks = tokenize_and_split(
        documents(spark, rows), tokenizer_file(vocabulary), 64, end_id=0
    )
    conflicting_columns = {name: chunks.piece for name in ("number", "group", "offset")}
    packed = pack(chunks.withColumns(conflicting_columns), 64, group_pieces=150)
    result = packed.collect()
    assert sort_by_repr(row[:5] for row in result) == expected_chunks(
        rows, vocabulary, 64
    )
    assert all(row.number == row.group == row.piece for row in result)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == {
        sequence_id: b"".join(chunk.ids for chunk in sequence_chunks)
        for sequence_id, sequence_chunks in collect_contiguous_sequences(
            result, 64
        ).items()
    }


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    expected = expected_chunks(
        zip(*table.to_pydict().values()), "word_bpe_49k.json", 2048
    )
    result = packed_sequences(spark, sample).collect()
    assert sort_by_repr(row[:5] for row in result) == [
        (*c[:4], zlib.crc32(c[4])) for c in expected
    ]
    lengths = [row.length for row in result]
    assert (
        len(collect_contiguous_sequences(result, 2048))
        <= bin_count_lower_bound(lengths, 2048) + 1
    )


def test_packing_excludes_payload_from_grouped_udf_and_limits_batch_size(spark, capsys):
    def batch_bytes(ids: pa.Array) -> pa.Array:
        return pa.array([ids.nbytes] * len(ids))

    ids = F.rpad(F.col("id").cast("string"), 1 << 16, "x").cast("binary")
    chunks = spark.range(100, numPartitions=1).withColumns(
        {"length": F.lit(4), "ids": ids}
    )
    packed = pack(
        chunks.withColumn("batch_bytes", F.arrow_udf(batch_bytes, "bigint")("ids")), 8
    )
    packed.explain()
    [grouped_node] = [
        line for line in capsys.readouterr().out.splitlines() if "GroupsInArrow" in line
    ]
    assert "ids#" not in grouped_node
    assert packed.filter(F.col("batch_bytes") <= 2 * CHUNK_BYTES).count() == 100
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None
