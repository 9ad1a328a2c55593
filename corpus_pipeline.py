"""Preparing a corpus for training, as stages that each write a table the next one reads.

Toxic documents go, one document of each group of near copies stays, secrets
are masked, and the rest is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import credentials, ngram_join, packing, toxicity
from feedforge.llm.members import mark_members
from feedforge.session import staged, work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.3, by a model of the labelled ones."""
    model = toxicity.fit_on_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.score_rows(docs.select(*COLUMNS), model)
    return scored.filter("toxicity < 0.3").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest id in each group that shares 80 % of its five-word shingles.

    Where rows share that id, the one of the smallest text stays.  Rows
    without an id stay.
    """
    groups = ngram_join.jaccard_components(docs, words=5, percent=80)
    copies = groups.filter("component_id <> doc_id").select("doc_id", F.lit(True).alias("copy")).distinct()
    repeated = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id", F.lit(False).alias("copy"))
    ids = staged(copies.union(repeated))
    marked = mark_members(docs.select(*COLUMNS), ids, "doc_id", "_marked")
    first = (marked.filter("_marked").join(ids.filter("copy"), "doc_id", "left_anti")
             .groupBy("doc_id").agg(F.min(F.struct(*COLUMNS)).alias("_row")).select("_row.*"))
    return marked.filter("NOT _marked").select(*COLUMNS).unionByName(first)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, every secret replaced by ``<secret>`` and ``n_chars`` counted anew."""
    masked = credentials.mask_rows(docs.select(*COLUMNS), "<secret>")
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of at most 2048 tokens."""
    return packing.pack(docs, capacity=2048)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of each group of near copies", drop_near_copies),
    ("mask secrets", mask_secrets),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the packed pieces."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
