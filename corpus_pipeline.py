"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
the ``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns,
including any extra ones. IDs may be null or duplicated, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.near_duplicates import drop_near_duplicates
from rollbook.llm.packing import tokenize_and_split, pack, tokenizer_file
from rollbook.llm.quality import drop_low_quality, train_quality
from rollbook.llm.queries import END_ID, SEQUENCE_TOKENS, SITE, TOKENIZER, read_table
from rollbook.llm.secret_scan import redact_secrets
from rollbook.scratch import materialize_and_clean_up


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality and those with null or blank text."""
    training_dfs = [read_table(spark, sf_dir, name) for name in ("documents", "labels")]
    return drop_low_quality(docs, train_quality(*training_dfs), *SITE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicate texts (80% overlap in five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 10 of 13 consecutive words match a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder without dropping any documents."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence."""
    chunks_df = tokenize_and_split(
        docs, tokenizer_file(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack(chunks_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs
