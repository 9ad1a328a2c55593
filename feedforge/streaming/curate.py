"""Streaming curation: each new landed row curated once into history or quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedforge.operators.enforce import enforce
from feedforge.operators.fingerprint import fingerprint
from feedforge.operators.incremental import without_ids
from feedforge.schemas import HISTORY, LANDING, QUARANTINE
from feedforge.streaming.common import bounded, read_batches, write_batch

# History and quarantine columns of one handled row; the payload is kept only for rejected rows.
HANDLED = StructType(HISTORY.fields + [f for f in QUARANTINE.fields if f.name not in HISTORY.fieldNames()])


def start_curation(spark: SparkSession, landing_path: str, base_history: DataFrame, out: str,
                   checkpoint: str, max_files: int | None = None,
                   base_quarantine: DataFrame | None = None) -> StreamingQuery:
    """Curate the landing folder as a stream into ``out``.

    The stream keeps every row id it has handled in its state, so an id is
    passed on once over the stream's life (exact replays share the id);
    each micro-batch then skips ids of the base history (and base
    quarantine).  A row is curated only after it landed, so a micro-batch
    reads just the runs since its oldest row, and none once the rows that
    earlier runs could have seen are worked through.  Fields are extracted
    before ids are compared, so payloads of accepted rows are neither shuffled
    nor held; a micro-batch takes about 512 MB of files, or ``max_files``.
    Accepted and rejected rows go out in one write.  ``structured_at`` is
    the micro-batch time, which the checkpoint records, in whole seconds.
    """
    reader = bounded(spark.readStream.schema(LANDING), 512 << 20, max_files)
    rows = enforce(reader.parquet(landing_path).withColumn("raw_ref_id", fingerprint()))
    kept = F.when(F.col("reject_reason").isNotNull(), F.col("raw_payload"))
    stream = (rows.withColumn("raw_payload", kept)
              .select("landed_at", *(c for c in HANDLED.fieldNames() if c != "structured_at"))
              .dropDuplicates(["raw_ref_id"])
              .withColumn("structured_at", F.date_trunc("second", F.current_timestamp())))
    done = [(store, store.agg(F.max("structured_at")).first()[0])
            for store in (base_history, base_quarantine) if store is not None]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        oldest = batch.agg(F.date_trunc("second", F.min("landed_at"))).first()[0]
        since = [store.filter(F.col("structured_at") >= oldest) for store, newest in done
                 if oldest and newest and newest >= oldest]
        write_batch(without_ids(batch, *since).select(*HANDLED.fieldNames()), out, batch_id)
        batch.unpersist()

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def curated_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, HANDLED).filter("reject_reason IS NULL").select(*HISTORY.fieldNames())


def quarantined_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, HANDLED).filter("reject_reason IS NOT NULL").select(*QUARANTINE.fieldNames())
