"""Where curated rows came from, and whether they still say what their source says."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.operators.enforce import enforce
from feedforge.operators.fingerprint import fingerprint
from feedforge.operators.transactions import POSITION
from feedforge.schemas import HISTORY_COLUMNS

FIELDS = ["user_id", "merchant_id", "amount"]


def message_sources(landing: DataFrame) -> DataFrame:
    """One row per landed id: position, earliest event time and what enforcement gives.

    Rows sharing an id are exact replays, so they agree in all but the event
    time; the values combine inside each task, without payloads.
    """
    rows = enforce(landing.withColumn("raw_ref_id", fingerprint())).select(
        "raw_ref_id", F.struct(*POSITION, F.col("reject_reason").isNotNull().alias("rejected"), *FIELDS)
        .alias("source"), "event_ts")
    return rows.groupBy("raw_ref_id").agg(F.first("source").alias("source"), F.min("event_ts").alias("event_ts"))


def history_lineage(history: DataFrame, landing: DataFrame) -> DataFrame:
    """Every history row with its source's position and a status.

    ``no_id``: the row has no id; ``no_source``: nothing landed has it;
    ``source_rejected``: enforcement rejects the source; ``values_differ``:
    it gives another user, merchant or amount; else ``ok``.  Rows without an
    id pass around the join, so however many there are, they form no hot key.
    """
    rows = history.select(*HISTORY_COLUMNS)
    traced = rows.filter("raw_ref_id IS NOT NULL").join(message_sources(landing), "raw_ref_id", "left")
    untraced = rows.filter("raw_ref_id IS NULL")
    source = F.col("source")
    same = F.lit(True)
    for name in FIELDS:
        same = same & F.col(name).eqNullSafe(source[name])
    status = (F.when(source.isNull(), "no_source").when(source["rejected"], "source_rejected")
              .when(~same, "values_differ").otherwise("ok"))
    with_source = traced.select(*HISTORY_COLUMNS, *[source[c].alias(c) for c in POSITION], "event_ts",
                                status.alias("status"))
    return with_source.unionByName(untraced.withColumn("status", F.lit("no_id")), allowMissingColumns=True)


def rebuilt_history(landing: DataFrame, history: DataFrame, structured_at: Column) -> DataFrame:
    """The history as everything landed gives it: one row per accepted id, beside what ``history`` had.

    ``curated_before`` is the earliest time at which the old history has the
    id; a new row gets ``structured_at``.  ``status`` is ``added`` for an id
    that is new, ``kept`` when an old row has the same values, else ``corrected``.
    """
    rows = message_sources(landing).filter("NOT source.rejected").select(
        "raw_ref_id", *[F.col("source")[name].alias(name) for name in FIELDS])
    old = history.filter("raw_ref_id IS NOT NULL")
    first = old.groupBy("raw_ref_id").agg(F.min("structured_at").alias("curated_before"), F.lit(True).alias("_old"))
    same = old.select("raw_ref_id", *FIELDS).distinct().withColumn("_same", F.lit(True))
    status = F.when(F.col("_old").isNull(), "added").when(F.col("_same"), "kept").otherwise("corrected")
    return rows.join(first, "raw_ref_id", "left").join(same, ["raw_ref_id", *FIELDS], "left").select(
        "raw_ref_id", *FIELDS, F.coalesce("curated_before", structured_at.cast("timestamp")).alias("structured_at"),
        "curated_before", status.alias("status"))


def without_source(history: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """History rows, unchanged, whose id is null or not in the rebuilt history."""
    rows = history.select(*HISTORY_COLUMNS)
    lost = rows.filter("raw_ref_id IS NOT NULL").join(rebuilt.select("raw_ref_id"), "raw_ref_id", "left_anti")
    return lost.unionByName(rows.filter("raw_ref_id IS NULL"))
