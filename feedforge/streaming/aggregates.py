"""Live aggregates over the landing stream.

Transactions are the accepted landed rows, one per broker position: the
earliest landed copy, as in the batch jobs.  The stream keeps the copies of
each position in its state.  When a micro-batch brings an earlier copy, the
one counted so far is taken back and the earlier one is added.

A micro-batch therefore writes changes: for each key it touched, by how much
the count and the total moved.  The sum of a key's changes is its current
value.  No watermark drops rows, since event times may trail by days.
:func:`merge_changes` adds up what finished micro-batches wrote, also while
the stream runs, so that reading the current values stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedforge.functions.money import CENTS, cents, sum_cents
from feedforge.operators.enforce import accepted, enforce
from feedforge.operators.transactions import POSITION, TX_COLUMNS, real_users
from feedforge.schemas import LANDING
from feedforge.sources.snapshots import committed_versions
from feedforge.streaming.common import batch_ids, bounded, read_batches, write_batch

WINDOW = "10 minutes"
SESSION_GAP = "30 minutes"
ROWS_PER_TASK = 1_000_000
USER_TIMES = "user_id STRING, event_ts TIMESTAMP, tx_count BIGINT, amount_total DECIMAL(38,2)"


def landing_stream(spark: SparkSession, landing_path: str, max_files: int | None = None) -> DataFrame:
    """The landing folder as a stream, in micro-batches of so many files or about 128 MB."""
    return bounded(spark.readStream.schema(LANDING), 128 << 20, max_files).parquet(landing_path)


def position_copies(landing: DataFrame) -> DataFrame:
    """Per touched position: all copies seen so far, each with the time of its micro-batch.

    Copies order by landing time first, so the least one is the transaction.
    """
    copy = F.struct("landed_at", "user_id", "merchant_id", "amount", "event_ts", "seen")
    return (accepted(enforce(landing)).select(*TX_COLUMNS, F.current_timestamp().alias("seen"))
            .groupBy(*POSITION)
            .agg(F.collect_set(copy).alias("copies"))
            .select("copies", F.current_timestamp().alias("now")))


def transaction_changes(touched: DataFrame) -> DataFrame:
    """Transactions to add (``sign`` 1) and to take back (-1) after a micro-batch."""
    before = F.filter("copies", lambda c: c["seen"] != F.col("now"))
    rows = touched.select(F.array_min("copies").alias("new"), F.array_min(before).alias("old"))
    added = F.struct(F.lit(1).alias("sign"), F.col("new").alias("tx"))
    taken_back = F.when(F.col("old").isNotNull(), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("tx")))
    return (rows.filter(F.col("old").isNull() | (F.col("old") != F.col("new")))
            .select(F.explode(F.array_compact(F.array(added, taken_back))).alias("change"))
            .select("change.sign", "change.tx.*"))


def _moved(changes: DataFrame, *keys: str | Column) -> DataFrame:
    """By how much each key's count and total moved."""
    value = cents(F.col("amount"))
    signed = F.when(F.col("sign") > 0, value).otherwise(-value).cast(CENTS)
    return changes.groupBy(*keys).agg(F.sum("sign").alias("tx_count"), sum_cents(signed).alias("total"))


def _start(landing: DataFrame, out: str, checkpoint: str, moved) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(moved(transaction_changes(batch)), out, batch_id)

    return (position_copies(landing).writeStream.outputMode("update").foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_velocity(landing: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Per-user counts and totals in tumbling ten-minute event-time windows."""
    return _start(landing, out, checkpoint, lambda changes: _moved(
        real_users(changes), F.window("event_ts", WINDOW), "user_id").select(
            "user_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "tx_count", F.col("total").alias("amount_total")))


def start_merchant_spend(landing: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Running transaction counts and totals per merchant."""
    return _start(landing, out, checkpoint, lambda changes: _moved(changes, "merchant_id")
                  .withColumnRenamed("total", "total_amount"))


def start_user_sessions(landing: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Transactions per user and instant, from which :func:`current_sessions` builds sessions."""
    return _start(landing, out, checkpoint, lambda changes: _moved(real_users(changes), "user_id", "event_ts")
                  .withColumnRenamed("total", "amount_total"))


MERGED = "_merged"


def _merged(spark: SparkSession, out: str, schema: StructType) -> tuple[int, DataFrame]:
    """(last batch whose changes are merged, the merged totals)."""
    versions = committed_versions(spark, f"{out}/{MERGED}")
    if not versions:
        return -1, spark.createDataFrame([], schema)
    return int(versions[-1][1:]), spark.read.schema(schema).parquet(f"{out}/{MERGED}/{versions[-1]}")


def _tasks(rows: DataFrame, most: int = ROWS_PER_TASK) -> int:
    """How many tasks take ``rows`` at about ``most`` each: 1, or no fewer than the session's shuffle partitions."""
    needed = -(-rows.count() // most)
    return max(needed, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if needed > 1 else 1


def _dealt(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    return rows.repartition(tasks, *keys) if tasks > 1 else rows


def _spread(rows: DataFrame, keys: list[str], most: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` dealt out by ``keys`` so that a task adds up about ``most`` of them, however many there are."""
    return _dealt(rows, _tasks(rows, most), *keys)


def _changes(spark: SparkSession, out: str, schema: StructType, until: int | None = None) -> DataFrame:
    """The merged totals and the changes written since."""
    last, merged = _merged(spark, out, schema)
    return merged.unionByName(read_batches(spark, out, schema, last, until).select(*schema.fieldNames()))


def _totals(spark: SparkSession, out: str, schema: StructType, until: int | None = None) -> DataFrame:
    *keys, count, total = schema.fieldNames()
    return _spread(_changes(spark, out, schema, until), keys).groupBy(*keys).agg(
        F.sum(count).alias(count), F.sum(total).cast(CENTS).alias(total))


def merge_changes(spark: SparkSession, out: str, schema: StructType) -> int:
    """Merge all finished micro-batches' changes into one table; returns the last batch it covers.

    The newest batch is left out, since a restart may write it again.  Every
    earlier one is final: a stream begins a batch only after the one before is
    committed.  Readers take the merged table with the later changes, so they
    see the same totals before, during and after a merge.
    """
    final = batch_ids(spark, out)[:-1]
    last, _ = _merged(spark, out, schema)
    if not final or final[-1] <= last:
        return last
    count, total = schema.fieldNames()[-2:]
    rows = _totals(spark, out, schema, final[-1]).filter((F.col(count) != 0) | (F.col(total) != 0))
    rows.write.mode("errorifexists").parquet(f"{out}/{MERGED}/v{final[-1]:019d}")
    return final[-1]


def current_totals(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The current count and total, the last two columns of ``schema``, for each of its other columns."""
    return _totals(spark, out, schema).filter(F.col(schema.fieldNames()[-2]) > 0)


def current_sessions(spark: SparkSession, out: str) -> DataFrame:
    """Activity sessions: a user's transactions with gaps of at most thirty minutes.

    No gap inside a half-hour bin can end a session, so only a user's bins
    are put in order, never the single transactions.  There are no more bins
    than changes, whose number decides how many tasks share the users.
    """
    schema = StructType.fromDDL(USER_TIMES)
    times = current_totals(spark, out, schema)
    bins = times.groupBy("user_id", F.window("event_ts", SESSION_GAP)).agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"),
        F.sum("tx_count").alias("tx_count"), F.sum("amount_total").alias("amount_total"))
    bins = _dealt(bins, _tasks(_changes(spark, out, schema)), "user_id")
    by_time = Window.partitionBy("user_id").orderBy("first")
    gap = F.expr(f"INTERVAL {SESSION_GAP}")
    begins = F.when(F.col("first") > F.lag("last").over(by_time) + gap, 1).otherwise(0)
    return (bins.withColumn("begins", begins).withColumn("session", F.sum("begins").over(by_time))
            .groupBy("user_id", "session")
            .agg(F.min("first").alias("session_start"), (F.max("last") + gap).alias("session_end"),
                 F.sum("tx_count").alias("tx_count"), F.sum("amount_total").cast(CENTS).alias("amount_total"))
            .drop("session"))
