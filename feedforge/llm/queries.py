"""Jobs over the stored corpus tables: functions of ``(spark, data_dir)``.

Each reads whole tables under ``data_dir``, applies one operator and derives
compact columns (counts, digests) from its output.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import (
    bpe_sql, credentials, fingerprints, language_id, language_model, lexical_search, near_vectors, ngram_join, packing,
    shards, token_counts, toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word shingles, copies included."""
    return ngram_join.jaccard_components(_table(spark, data_dir, "documents"), words=4, percent=85)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a 1024-token window."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), capacity=2048)


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike these are."""
    return fingerprints.edited_versions(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return near_vectors.near_duplicates(_table(spark, data_dir, "embeddings"), least=0.93)


def _held_out(folds: int):
    """One fold of the documents, by the checksum of their id, that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_on_sample(docs, labels.filter(~_held_out(4)))
    scores = toxicity.score_texts(docs, model)
    return scores.select("doc_id", _held_out(4).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of the documents is held out from training."""
    scores = language_model.score_texts(_table(spark, data_dir, "documents"), training=~_held_out(7))
    return scores.select("doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random strings in every document, counted by kind.

    ``base_sha256`` digests the spans of the three fixed patterns; ``spans``
    lists all spans, those of the token-efficiency test included.
    """
    found = credentials.scan_secrets(_table(spark, data_dir, "documents"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = "cast(size(filter(spans, s -> s.kind = '{}')) as bigint)"
    return found.select(
        "doc_id", *[F.expr(count.format(kind)).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(F.expr(joined.format("filter(spans, s -> s.kind <> 'random')")), 256).alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of ids and bytes."""

    def digests(ids: str, decoded: bytes) -> tuple[int, str, str]:
        return (ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                hashlib.sha256(decoded).hexdigest())

    return bpe_sql.encode_and_decode(_table(spark, data_dir, "documents"), digests,
                                     "n_tokens long, ids_sha256 string, decoded_sha256 string")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of equal row counts and equal source mixture."""
    dealt = shards.interleaved_shards(_table(spark, data_dir, "documents"), shards=16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test questions."""
    return lexical_search.top_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents")
    found = language_id.predict_languages(docs, language_id.fit(docs.filter(~_held_out(4))))
    return found.select("doc_id", _held_out(4).alias("held_out"), "lang_pred", "score")
