"""Broker topics: a Kafka transport, or Parquet files with the same columns.

The container this library is tested in has no Kafka connector, so the file
stand-in (``fmt="parquet"``) carries Spark's broker record columns and is
read and written the same way; ``fmt="kafka"`` passes ``options`` such as
``kafka.bootstrap.servers`` through to Spark's Kafka source and sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.schemas import BROKER_RECORD



def topic_source(spark: SparkSession, path_or_topics: str, fmt: str = "parquet",
                 options: dict | None = None, max_files: int | None = None) -> DataFrame:
    """A stream of broker records.

    Kafka: subscribes to the comma-separated topics, tolerates lost offsets
    and, like a fresh consumer, starts at the latest offsets unless
    ``startingOffsets`` is given.  Files: every Parquet file under the path,
    read with the declared broker record schema.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", path_or_topics) \
            .option("failOnDataLoss", "false")
        return reader.options(**opts).load()
    reader = spark.readStream.schema(BROKER_RECORD).options(**opts)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path_or_topics)


def as_records(df: DataFrame, topic: str = "topic", value: str = "value",
               header_cols: list[str] | None = None) -> DataFrame:
    """Unkeyed broker records: UTF-8 value bytes on a topic, optional headers."""
    headers = [F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
               for c in (header_cols or [])]
    cols = [F.lit(None).cast("binary").alias("key"),
            F.encode(F.col(value), "UTF-8").alias("value"),
            F.col(topic).alias("topic")]
    if headers:
        cols.append(F.array(*headers).alias("headers"))
    return df.select(*cols)


def topic_sink(records: DataFrame, target: str, fmt: str = "parquet",
               options: dict | None = None) -> None:
    """Publish records: to Kafka (``target`` ignored) or append to a Parquet folder."""
    if fmt == "kafka":
        records.write.format("kafka").options(**(options or {})).save()
        return
    records.write.mode("append").parquet(target)


def header_value(name: str) -> F.Column:
    """Text of the first header called ``name``."""
    match = F.filter(F.col("headers"), lambda h: h["key"] == name)
    return F.element_at(match, 1)["value"].cast("string")
