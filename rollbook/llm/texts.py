"""Apply Python functions to whole texts in bounded chunks, and hash words and shingles."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def chunk_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield lists of texts totalling about ``CHUNK_BYTES``. A single text is never split."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py())
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


@contextmanager
def chunk_sized_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to ``CHUNK_BYTES``, unless the session already sets a limit.

    Several copies of a batch are held off-heap, and by default a batch can be a task's whole input.
    """
    is_unset = spark.conf.get(BATCH_BYTES_SETTING, None) is None
    if is_unset:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(BATCH_BYTES_SETTING)


def map_text_chunks(
    func: Callable[[list[bytes]], Sequence[Any]], return_type: str
) -> Column:
    """Apply ``func`` to chunks of ``text`` as an Arrow UDF. It must return one value per text."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python workers are reused, and their allocators retain memory freed by earlier tasks.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        for batch in batches:
            for texts in chunk_texts(batch):
                yield pa.array(func(texts), arrow_type)

    return F.arrow_udf(process_batches, data_type)(text_bytes())


def map_texts(func: Callable[[bytes], Any], return_type: str) -> Column:
    """Apply ``func`` to each ``text`` value, producing a column of ``return_type``."""
    return map_text_chunks(lambda texts: [func(text) for text in texts], return_type)


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash per word, after lowercasing A-Z and splitting on ASCII whitespace."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return sorted, distinct hashes of ``width``-word shingles. A shorter text is one shingle."""
    width = min(width, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - width + 1]
    for i in range(1, width):
        shingles = (shingles ^ shingles >> 29) * _GOLDEN_RATIO + word_hashes[i:][
            : len(shingles)
        ]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
