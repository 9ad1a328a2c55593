"""Producer-side jobs: envelopes for transaction requests and generated replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.operators import envelopes as EN
from feedforge.operators.enforce import accepted, enforce
from feedforge.schemas import LANDING, PUBLISHED_RECORD
from feedforge.session import prepare_session, work_dir
from feedforge.sources.tables import read_parquet, read_table
from feedforge.sources.topics import as_records, header_value, topic_sink


def _requests(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "tx_requests")


def _replies(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "model_replies")


def encode_graph(spark: SparkSession, root: str) -> DataFrame:
    return EN.encode_graph(_requests(spark, root))


def encode_document(spark: SparkSession, root: str) -> DataFrame:
    return EN.encode_document(_requests(spark, root))


def encode_keyvalue(spark: SparkSession, root: str) -> DataFrame:
    return EN.encode_keyvalue(_requests(spark, root))


def route_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return EN.route_by_mode(_requests(spark, root))


def clean_json_text(spark: SparkSession, root: str) -> DataFrame:
    return EN.clean_json_text(_replies(spark, root))


def validate_envelope(spark: SparkSession, root: str) -> DataFrame:
    return EN.validate_envelope(_replies(spark, root))


def envelope_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Encode requests, enforce the schema on them as landed rows, compare values."""
    requests = _requests(spark, root)
    routed = EN.encode_routed(requests)
    as_landed = routed.select(
        F.col("topic").alias("source_topic"), F.col("value").alias("raw_payload"),
        F.current_timestamp().alias("landed_at"), F.lit(0).alias("source_partition"),
        F.col("request_id").alias("source_offset"), F.lit(None).cast("timestamp").alias("event_ts"),
    ).select(*[f.name for f in LANDING.fields])
    back = accepted(enforce(as_landed)).select(
        F.col("source_offset").alias("request_id"), "user_id", "merchant_id", "amount")
    expected = requests.select(
        "request_id", F.coalesce("user_id", F.lit("None")).alias("_user"),
        F.when(EN.shape_of_mode(F.col("mode")) == "document", F.col("merchant_name"))
        .otherwise(F.col("merchant_id")).alias("_merchant"),
        F.col("amount").alias("_amount"))
    same = ((F.col("user_id") == F.col("_user")) & (F.col("merchant_id") == F.col("_merchant"))
            & (F.col("amount") == F.col("_amount")))
    return back.join(expected, "request_id").select(
        "request_id", "user_id", "merchant_id", "amount", F.coalesce(same, F.lit(False)).alias("same"))


def _published(spark: SparkSession, target: str) -> DataFrame:
    return read_parquet(spark, target, PUBLISHED_RECORD)


def publish_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Publish every request with an amount to its mode's topic; read the records back."""
    routed = EN.encode_routed(_requests(spark, root))
    target = work_dir(spark, "published-transactions")
    topic_sink(as_records(routed, header_cols=["request_id"]), target)
    out = _published(spark, target)
    return out.select(header_value("request_id").cast("bigint").alias("request_id"), "topic",
                      F.col("value").cast("string").alias("value"))


def publish_model_replies(spark: SparkSession, root: str) -> DataFrame:
    """Publish valid generated envelopes; failed replies keep their raw text."""
    checked = EN.publishable_replies(_replies(spark, root))
    target = work_dir(spark, "published-replies")
    ok = checked.filter(F.col("status") == "success")
    topic_sink(as_records(ok, header_cols=["reply_id"]), target)
    published = _published(spark, target).select(
        header_value("reply_id").cast("bigint").alias("reply_id"), "topic",
        F.col("value").cast("string").alias("value"), F.lit("success").alias("status"),
        F.lit(None).cast("string").alias("error"))
    failed = checked.filter(F.col("status") != "success").select(
        "reply_id", "topic", "value", "status", "error")
    return published.unionByName(failed).select("reply_id", "status", "topic", "value", "error")
