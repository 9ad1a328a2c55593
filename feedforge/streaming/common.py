"""Batch-id keyed output folders shared by the streaming jobs.

A micro-batch writes its rows to ``<out>/batch_id=<n>/attempt=<stamp>``, a
folder no earlier attempt used, so nothing is overwritten or deleted.
Readers take, for each batch id, the newest attempt that committed: a batch
replayed after a failure therefore counts once, with the rows of its last
complete attempt.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from feedforge.sources.snapshots import folder_names

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"


def batch_folder(out: str, batch_id: int) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{out.rstrip('/')}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={stamp}-{uuid.uuid4().hex[:8]}"


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt of that batch."""
    df.write.mode("errorifexists").parquet(batch_folder(out, batch_id))


def batch_ids(spark: SparkSession, out: str) -> list[int]:
    """Ids of all batches that began to write, ascending."""
    return sorted(int(name.split("=")[1]) for name in folder_names(spark, out) if name.startswith(f"{BATCH_COLUMN}="))


def read_batches(spark: SparkSession, out: str, schema: StructType, after: int = -1,
                 until: int | None = None) -> DataFrame:
    """Rows of the newest attempt of every batch, or of those after ``after`` up to ``until``.

    The newest attempts, one row a batch, go to every task, so that the rows of a
    batch stay spread as they were written.
    """
    full = StructType(schema.fields + [StructField(BATCH_COLUMN, LongType()),
                                       StructField(ATTEMPT_COLUMN, StringType())])
    wanted = [f"{out.rstrip('/')}/{BATCH_COLUMN}={n}" for n in batch_ids(spark, out)
              if n > after and (until is None or n <= until)]
    if not wanted:
        return spark.createDataFrame([], full).drop(ATTEMPT_COLUMN)
    rows = spark.read.schema(full).option("basePath", out).parquet(*wanted)
    newest = rows.groupBy(BATCH_COLUMN).agg(F.max(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))
    return rows.join(F.broadcast(newest), [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi").drop(ATTEMPT_COLUMN)


def bounded(reader: DataStreamReader, size: int, max_files: int | None = None) -> DataStreamReader:
    """Micro-batches of at most ``max_files`` new files or, without that, of about ``size`` bytes.

    What one task reads and holds then depends on the size of a micro-batch,
    not on how much has landed since the last run.
    """
    if max_files:
        return reader.option("maxFilesPerTrigger", str(max_files))
    return reader.option("maxBytesPerTrigger", str(size))


def run(query_builder: Callable[[], StreamingQuery], spark: SparkSession | None = None,
        state_partitions: int | None = None) -> None:
    """Start a query and wait until it has processed everything available.

    A stream keeps the number of state partitions of its first start for good.
    It is the session's ``spark.sql.shuffle.partitions``, or ``state_partitions``
    when given; the session's own setting is restored once the query runs.
    """
    previous = None
    if spark is not None and state_partitions is not None:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        q = query_builder()
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
