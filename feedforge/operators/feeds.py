"""Feed health: reconciliation, rejection categories, offset gaps,
redeliveries, late arrivals and landing lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.functions import json as J
from feedforge.functions.timefmt import seconds_between
from feedforge.operators.enforce import DOC, enforce, parse_once
from feedforge.operators.transactions import POSITION, first_per_key

HOUR_SECONDS = 3600
# Offsets are examined in blocks of this many, so a busy topic partition is
# spread over many tasks; gaps across block edges come from block summaries.
OFFSET_BLOCK = 1 << 20


def feed_reconciliation(landing: DataFrame) -> DataFrame:
    """Per topic: landed rows, distinct positions, accepted, rejected and null payloads.

    Rows are first combined per position, so distinct positions are counted
    by a second, much smaller aggregation instead of a distinct set per topic.
    """
    rows = enforce(landing)
    per_position = rows.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("raw_payload").isNull()).alias("null_payloads"),
    )
    return per_position.groupBy("source_topic").agg(
        F.sum("landed").alias("landed"),
        F.count(F.lit(1)).alias("positions"),
        F.sum("accepted").alias("accepted"),
        F.sum("rejected").alias("rejected"),
        F.sum("null_payloads").alias("null_payloads"),
    )


def quarantine_reasons(landing: DataFrame) -> DataFrame:
    return (enforce(landing).filter(F.col("reject_reason").isNotNull())
            .groupBy("source_topic", F.col("reject_reason").alias("category"))
            .agg(F.count(F.lit(1)).alias("rows")))


def observed_positions(landing: DataFrame, records: DataFrame) -> DataFrame:
    return landing.select(*POSITION).unionByName(records.select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset")))


def offset_gaps(positions: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of unobserved offsets per topic partition.

    Repeated positions need no de-duplication: a repeat follows itself with a
    difference of zero and opens no gap.
    """
    keys = ["source_topic", "source_partition"]
    pos = positions.filter(F.col("source_offset").isNotNull()) \
        .withColumn("_blk", F.floor(F.col("source_offset") / F.lit(block)))
    inner_w = Window.partitionBy(*keys, "_blk").orderBy("source_offset")
    inner = (pos.withColumn("_prev", F.lag("source_offset").over(inner_w))
             .filter(F.col("source_offset") - F.col("_prev") > 1)
             .select(*keys, (F.col("_prev") + 1).alias("gap_start"),
                     (F.col("source_offset") - 1).alias("gap_end")))
    blocks = pos.groupBy(*keys, "_blk").agg(F.min("source_offset").alias("_lo"),
                                             F.max("source_offset").alias("_hi"))
    outer_w = Window.partitionBy(*keys).orderBy("_blk")
    outer = (blocks.withColumn("_prev_hi", F.lag("_hi").over(outer_w))
             .filter(F.col("_lo") - F.col("_prev_hi") > 1)
             .select(*keys, (F.col("_prev_hi") + 1).alias("gap_start"),
                     (F.col("_lo") - 1).alias("gap_end")))
    return inner.unionByName(outer).withColumn(
        "missing", F.col("gap_end") - F.col("gap_start") + 1)


def redelivered_messages(landing: DataFrame) -> DataFrame:
    """Bodies landed at more than one position of the same topic.

    Bodies are compared by digest; the text is fetched only for repeated ones,
    from the first position that holds them.
    """
    bodies = landing.filter(F.col("raw_payload").isNotNull()) \
        .withColumn("_body", F.sha2("raw_payload", 256))
    repeated = (bodies.select(*POSITION, "_body").distinct().groupBy("source_topic", "_body")
                .agg(F.count(F.lit(1)).alias("positions"),
                     F.min("source_offset").alias("first_offset"),
                     F.max("source_offset").alias("last_offset"),
                     F.min(F.struct("source_partition", "source_offset")).alias("_at"))
                .filter(F.col("positions") > 1)
                .select("*", "_at.*").drop("_at"))
    return (bodies.select(*POSITION, "_body", "raw_payload").join(repeated, [*POSITION, "_body"])
            .dropDuplicates([*POSITION, "_body"])
            .select("source_topic", "raw_payload", "positions", "first_offset", "last_offset"))


def duplicate_tx_ids(landing: DataFrame) -> DataFrame:
    """Document transaction ids found at more than one position."""
    parsed = parse_once(landing.select(*POSITION, "raw_payload"))
    tx_node = J.member(F.col(DOC), "tx_id")
    with_id = parsed.filter(J.is_object(F.col(DOC)) & (J.kind(tx_node) == "string")) \
        .select(*POSITION, F.sha2("raw_payload", 256).alias("body"),
                F.try_variant_get(tx_node, "$", "string").alias("tx_id"))
    return (with_id.groupBy("tx_id")
            .agg(F.count_distinct(*POSITION).alias("positions"),
                 F.count_distinct("body").alias("bodies"))
            .filter(F.col("positions") > 1))


def late_arrivals(landing: DataFrame, seconds: int = HOUR_SECONDS) -> DataFrame:
    first = first_per_key(landing.select(*POSITION, "landed_at", "event_ts"), POSITION,
                          [F.col("landed_at"), F.col("event_ts")])
    delay = seconds_between(F.col("landed_at"), F.col("event_ts"))
    return (first.filter(F.col("event_ts").isNotNull())
            .select(*POSITION, "event_ts", "landed_at", delay.alias("delay_seconds"))
            .filter(F.col("delay_seconds") > seconds))


def landing_lag_quantiles(landing: DataFrame, accuracy: int = 10000) -> DataFrame:
    lag = seconds_between(F.col("landed_at"), F.col("event_ts"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (landing.filter(F.col("event_ts").isNotNull())
            .groupBy("source_topic", F.to_date("landed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("source_topic", "day", "rows", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def topic_hourly_volume(landing: DataFrame, late_seconds: int = HOUR_SECONDS) -> DataFrame:
    rows = enforce(landing)
    late = F.col("event_ts").isNotNull() & (
        seconds_between(F.col("landed_at"), F.col("event_ts")) > late_seconds)
    return rows.groupBy("source_topic", F.date_trunc("hour", "landed_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(late).alias("late"),
    )
