"""Incremental curation: what is landed, what is already curated, what is next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.functions.text import utf8_text
from feedforge.operators.enforce import enforce
from feedforge.operators.fingerprint import fingerprint
from feedforge.operators.transactions import POSITION
from feedforge.schemas import LANDING_COLUMNS

UNPROCESSED_COLUMNS = ["raw_ref_id", "source_topic", "source_partition", "source_offset",
                       "landed_at", "raw_payload"]
LANDING_ORDER = ["landed_at", "source_topic", "source_partition", "source_offset", "raw_ref_id"]


def landing_projection(records: DataFrame, landed_at: Column | None = None) -> DataFrame:
    """Broker records as landing rows: topic renamed, value decoded, time stamped.

    Works on batch and streaming frames alike; in a stream
    ``current_timestamp()`` is the micro-batch time.
    """
    stamp = landed_at if landed_at is not None else F.current_timestamp()
    return records.select(
        F.col("topic").alias("source_topic"),
        utf8_text(F.col("value")).alias("raw_payload"),
        stamp.alias("landed_at"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("timestamp").alias("event_ts"),
    )


def union_sources(*frames: DataFrame) -> DataFrame:
    """UNION ALL of landing-shaped frames, matched by column name."""
    out = frames[0].select(*LANDING_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*LANDING_COLUMNS), allowMissingColumns=True)
    return out


def processed_ids(history: DataFrame) -> DataFrame:
    return history.select("raw_ref_id").filter(F.col("raw_ref_id").isNotNull()).distinct()


def unprocessed_rows(landing: DataFrame, *skip_sets: DataFrame) -> DataFrame:
    """Landed rows whose id is in none of the skip sets (e.g. history, quarantine).

    A left anti join on the id: the planner (and adaptive execution at run
    time) picks a broadcast when the id set is small and a sort-merge join
    otherwise.
    """
    return without_ids(landing.withColumn("raw_ref_id", fingerprint()).select(*UNPROCESSED_COLUMNS), *skip_sets)


def without_ids(rows: DataFrame, *skip_sets: DataFrame) -> DataFrame:
    """``rows`` whose ``raw_ref_id`` is in none of the skip sets."""
    for ids in skip_sets:
        rows = rows.join(processed_ids(ids), "raw_ref_id", "left_anti")
    return rows


def handled_rows(landing: DataFrame) -> DataFrame:
    """Landed rows with id, extracted fields and outcome, and the payload only of rejected ones.

    The columns leave through a generator, so that a join on the id stays
    above the extraction and shuffles no accepted payload.
    """
    rows = enforce(landing.withColumn("raw_ref_id", fingerprint()))
    payload = F.when(F.col("reject_reason").isNotNull(), F.col("raw_payload")).alias("raw_payload")
    kept = ["raw_ref_id", *POSITION, "user_id", "merchant_id", "amount", "reject_reason"]
    return rows.select(F.inline(F.array(F.struct(*kept, payload))))


def next_batch(backlog: DataFrame, n: int = 10, *skip_sets: DataFrame) -> DataFrame:
    """The next ``n`` rows in landing order whose id is in none of the skip sets.

    They are picked by id and position; only their payloads are shuffled.
    """
    rows = backlog.withColumn("raw_ref_id", fingerprint()).select(*UNPROCESSED_COLUMNS)
    # Through a generator, as in handled_rows: the join then shuffles no payload.
    ids = (without_ids(rows.select(F.inline(F.array(F.struct(*LANDING_ORDER)))), *skip_sets).distinct()
           .orderBy(*LANDING_ORDER).limit(n).select("raw_ref_id"))
    first = rows.join(F.broadcast(ids), "raw_ref_id", "left_semi").dropDuplicates(["raw_ref_id"])
    w = Window.orderBy(*LANDING_ORDER)
    return first.select(F.row_number().over(w).cast("int").alias("pos"), *UNPROCESSED_COLUMNS)


def run_report(backlog: DataFrame, *skip_sets: DataFrame) -> DataFrame:
    """What one curation run over the backlog does: one row of counts."""
    # Rows of one id are equal, so the payloads need not be shuffled to count ids.
    rows = without_ids(handled_rows(backlog).select("raw_ref_id", "reject_reason"), *skip_sets)
    counts = rows.dropDuplicates(["raw_ref_id"]).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    return report_of(counts)


def report_of(counts: DataFrame) -> DataFrame:
    status = (F.when(F.col("candidates") == 0, F.lit("nothing_new"))
              .when(F.col("accepted") == 0, F.lit("nothing_parsed"))
              .otherwise(F.lit("processed")))
    message = (F.when(F.col("candidates") == 0, F.lit("The backlog is empty."))
               .when(F.col("accepted") == 0,
                     F.format_string("None of the %d waiting rows fits a known shape; all went to quarantine.",
                                     F.col("candidates")))
               .otherwise(F.format_string("History grew by %d rows; quarantine took %d.",
                                          F.col("accepted"), F.col("rejected"))))
    return counts.select(status.alias("status"), "candidates", "accepted", "rejected",
                         message.alias("message"))
