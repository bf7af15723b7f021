"""Tokenize documents and pack them into training sequences with little padding."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm.bin_completion import complete_bins
from rollbook.llm.encoding import ID_BYTES, Encoder
from rollbook.llm.rows import unique_column_name
from rollbook.llm.texts import chunk_sized_batches, map_texts
from rollbook.scratch import materialize


def tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer file under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result only if it exceeds ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (token ids as bytes). ``tokenizer_path`` points to a ``tokenizers`` file
    on the driver. Null text is treated as empty and produces only ``end_id``. Duplicate rows
    produce duplicate pieces.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path).to_str()
    )
    end_token, piece_bytes, encoder = (
        end_id.to_bytes(ID_BYTES, "little"),
        max_tokens * ID_BYTES,
        None,
    )

    def encode_and_split(text: bytes) -> list[bytes]:
        nonlocal encoder
        encoder = encoder or Encoder(tokenizer_json.value)
        ids = encoder.encode(text) + end_token
        return [
            ids[start : start + piece_bytes]
            for start in range(0, len(ids), piece_bytes)
        ]

    exploded_pieces = F.posexplode(map_texts(encode_and_split, "array<binary>")).alias(
        "piece", "ids"
    )
    return docs.select("doc_id", exploded_pieces).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * max_tokens).alias("start"),
        (F.length("ids") / ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


def pack(
    pieces: DataFrame,
    max_tokens: int,
    group_pieces: int = 10_000,
    max_completions: int = 2000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, preserving its other columns.

    Each ``length`` must be between 1 and ``max_tokens``. Pieces are hash-partitioned evenly into
    groups of about ``group_pieces``, regardless of their ids or order. Each group is packed by bin
    completion, trying up to ``max_completions`` alternatives, and ends in a partly filled sequence.
    Only a group's lengths are held in memory; the other columns are streamed through a join with
    the placements.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "number")
    # Materialize the generated row ids so they stay stable across task retries.
    with chunk_sized_batches(pieces.sparkSession):
        indexed_pieces = materialize(
            pieces.withColumn(row_id_col, F.monotonically_increasing_id()), "pieces"
        )
    n_groups = indexed_pieces.count() // group_pieces + 1

    def pack_group(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by(row_id_col)
        sequence_indices, offsets = _compute_placements(
            table["length"].to_pylist(), max_tokens, max_completions
        )
        sequence_ids = sequence_indices * n_groups + key[0].as_py()
        return pa.table(
            {
                row_id_col: table[row_id_col],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    group = F.pmod(F.xxhash64(row_id_col), F.lit(n_groups)).alias("group")
    placements = (
        indexed_pieces.select(row_id_col, "length", group)
        .groupBy("group")
        .applyInArrow(
            pack_group, f"{row_id_col} bigint, sequence_id bigint, offset bigint"
        )
    )
    return indexed_pieces.join(placements.hint("shuffle_hash"), row_id_col).drop(
        row_id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces into binary ``ids``, with ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _compute_placements(
    lengths: list[int], max_tokens: int, max_completions: int
) -> np.ndarray:
    """Return a two-row array holding each piece's sequence index and offset."""
    unplaced_by_length = defaultdict(list)
    for piece_index, length in enumerate(lengths):
        unplaced_by_length[length].append(piece_index)
    placements = np.empty((2, len(lengths)), np.int64)
    for sequence_index, piece_lengths in enumerate(
        complete_bins(lengths, max_tokens, max_completions)
    ):
        offset = 0
        for length in piece_lengths:
            placements[:, unplaced_by_length[length].pop()] = sequence_index, offset
            offset += length
    return placements
