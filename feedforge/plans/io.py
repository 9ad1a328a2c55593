"""Jobs that exercise the transports and tables on their own.

Each reads a stored table, moves it through one source or sink under a
fresh work folder, and returns what arrived, so the connector can be checked
in isolation from the rest of the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.operators import enforce as E
from feedforge.operators.fingerprint import fingerprint
from feedforge.schemas import BROKER_RECORD, LANDING, PUBLISHED_RECORD
from feedforge.session import prepare_session, staged, work_dir
from feedforge.sources.history import history_append as append_history
from feedforge.sources.history import history_scan as scan_history
from feedforge.sources.tables import read_parquet, read_table, stream_path, table_path
from feedforge.sources.topics import as_records, topic_sink as publish
from feedforge.sources.topics import topic_source as subscribe
from feedforge.streaming.common import run


def topic_source(spark: SparkSession, root: str) -> DataFrame:
    """Pending broker records read as a stream with the broker record schema."""
    prepare_session(spark)
    out = work_dir(spark, "topic-source")
    stream = subscribe(spark, stream_path(spark, table_path(root, "feed_records")))
    run(lambda: stream.writeStream.format("parquet").option("checkpointLocation", f"{out}/ck")
        .trigger(availableNow=True).start(f"{out}/records"))
    return read_parquet(spark, f"{out}/records", BROKER_RECORD)


def landing_sink(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows streamed through the Parquet landing sink; the sink read back."""
    prepare_session(spark)
    out = work_dir(spark, "landing-sink")
    stream = spark.readStream.schema(LANDING).parquet(
        stream_path(spark, table_path(root, "landed_messages")))
    run(lambda: stream.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{out}/ck").trigger(availableNow=True)
        .start(f"{out}/landing"))
    return read_parquet(spark, f"{out}/landing", LANDING)


def history_scan(spark: SparkSession, root: str) -> DataFrame:
    """The curated history with its five declared columns."""
    prepare_session(spark)
    return scan_history(spark, table_path(root, "structured_history"))


def history_append(spark: SparkSession, root: str) -> DataFrame:
    """The backlog's accepted rows appended once per id, one run after another, to a new history."""
    prepare_session(spark)
    target = work_dir(spark, "history-append") + "/history"
    curated = staged(E.enforce_schema(read_table(spark, root, "landed_messages")).dropDuplicates(["raw_ref_id"]))
    first = F.pmod(F.hash("raw_ref_id"), F.lit(2)) == 0
    append_history(curated.filter(first), target)
    append_history(curated.filter(~first), target)
    return scan_history(spark, target)


def topic_sink(spark: SparkSession, root: str) -> DataFrame:
    """Every landed payload published back to its topic, unkeyed, tombstones included."""
    prepare_session(spark)
    target = work_dir(spark, "topic-sink")
    landing = read_table(spark, root, "landed_messages")
    records = as_records(landing.select(F.col("source_topic").alias("topic"),
                                        F.col("raw_payload").alias("value")))
    publish(records, target)
    return read_parquet(spark, target, PUBLISHED_RECORD).select("key", "value", "topic")


def coerce_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row with its shape, coerced fields and rejection reason."""
    prepare_session(spark)
    rows = E.enforce(read_table(spark, root, "landed_messages").withColumn("raw_ref_id", fingerprint()))
    return rows.select("raw_ref_id", "source_topic", "shape", "user_id", "merchant_id", "amount",
                       "reject_reason")
