"""Corpus jobs that run each operator with its production settings on a folder of tables.

The folder contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, each as
``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.decontamination import benchmark_overlaps
from rollbook.llm.language_model import score_texts
from rollbook.llm.minhash import SimilaritySettings
from rollbook.llm.near_duplicates import find_near_duplicate_groups
from rollbook.llm.neighbours import find_nearest_neighbours
from rollbook.llm.packing import tokenize_and_split, pack, tokenizer_file
from rollbook.llm.quality import score_quality, train_quality
from rollbook.llm.secret_scan import find_secrets
from rollbook.llm.sharding import shard_documents
from rollbook.llm.toxicity import score_toxicity, train_toxicity
from rollbook.llm.url_filter import ALLOW, BLOCK, apply_url_rules

QUERY_EVERY = 50
TOXIC_FROM = 0.7
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
# Documents have no URL, so source and language serve as proxies for host and path.
SITE = ("source", "lang")
GENERAL_SECRETS = ("assign", "access", "hex")
# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five cosine nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(
        docs, SimilaritySettings(shingle_words=3, min_percent=85)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = train_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    docs = read_table(spark, folder, "documents")
    chunks = tokenize_and_split(
        docs, tokenizer_file(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that overlap a benchmark item, with the position of each overlap."""
    docs = read_table(spark, folder, "documents")
    return benchmark_overlaps(docs, read_table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document probabilities and code lengths with models trained on 90% of the corpus."""
    return score_texts(
        read_table(spark, folder, "documents"), held_out=_in_fold(0, of=10)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_structs))
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(read_table(spark, folder, "pages"), rules).drop("url")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that each document is high quality from its text and site."""
    docs = read_table(spark, folder, "documents")
    model = train_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model, *SITE).drop("row_key")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Always null: adding a shard to a byte-balanced layout requires a full reshard.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three generic kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in GENERAL_SECRETS
        ),
        F.sha2(format_spans(filter_by_kind(*GENERAL_SECRETS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, given ``of`` folds. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
