"""Landing: broker records into the raw Parquet landing folder, once each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedforge.operators.incremental import landing_projection
from feedforge.operators.transactions import POSITION
from feedforge.sources.topics import topic_source


def landing_stream(records: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Projected landing rows, each broker position once, without the positions in ``held``.

    The checkpoint already stops a restart from re-reading records; the
    de-duplication on the position also drops records the broker delivered
    twice, whichever micro-batch the copy arrives in.
    """
    rows = landing_projection(records).dropDuplicates(POSITION)
    return rows if held is None else rows.join(held, POSITION, "left_anti")


def start_landing(spark: SparkSession, source: str, landing_path: str, checkpoint: str,
                  fmt: str = "parquet", options: dict | None = None,
                  max_files: int | None = None, available_now: bool = True,
                  processing_time: str | None = None, held: DataFrame | None = None) -> StreamingQuery:
    """Append every micro-batch to ``landing_path``; resume from ``checkpoint``.

    ``held`` has the positions that landed in other ways; they are skipped.
    """
    rows = landing_stream(topic_source(spark, source, fmt, options, max_files), held)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(landing_path)
