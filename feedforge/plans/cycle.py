"""The scheduled cycle: land what is pending, curate the backlog, have it reviewed.

All stores of the cycle lie in one lake (see :mod:`feedforge.sources.lake`):
``landing``, ``history``, ``quarantine`` and ``reviews``, and ``unreviewed``,
the history folders whose review is still due.  A run publishes its landed,
curated and quarantined rows in one step, together with the review they are
due.  A run that stops before that step changed nothing, and the next one does
its work.  A run that stops after it leaves the review due, and the next run
has it done first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.money import CENTS, sum_cents
from feedforge.operators.audit import AUDIT_RESULT, audit_batches, audit_with_model, summary_reviewer
from feedforge.operators.curate import curate, split_run
from feedforge.operators.incremental import landing_projection
from feedforge.operators.transactions import POSITION
from feedforge.schemas import HISTORY, LANDING, QUARANTINE
from feedforge.session import prepare_session, staged, work_dir
from feedforge.sources.lake import lake_folders, publish, read_folders, read_lake, write_folder
from feedforge.sources.tables import read_table, table_path


def not_landed_yet(records: DataFrame, landing: DataFrame) -> DataFrame:
    """Landing rows of the records at positions that landing does not hold, once each."""
    return (landing_projection(records).dropDuplicates(POSITION)
            .join(landing.select(*POSITION), POSITION, "left_anti").select(*LANDING.fieldNames()))


def review_due(spark: SparkSession, lake: str, reviewer: Callable[[str], str]) -> None:
    """Have every history folder reviewed whose review is due, and store the comments or skipped notes."""
    for folder in lake_folders(spark, lake).get("unreviewed", []):
        comments = audit_with_model(audit_batches(read_folders(spark, [folder], HISTORY)), reviewer)
        written = write_folder(comments, lake, "reviews")
        tables = lake_folders(spark, lake)
        publish(spark, lake, {"reviews": [*tables.get("reviews", []), written],
                              "unreviewed": [f for f in tables["unreviewed"] if f != folder]})


def run_cycle(spark: SparkSession, lake: str, records: DataFrame,
              reviewer: Callable[[str], str] = summary_reviewer) -> DataFrame:
    """Run the cycle once over the lake and the pending broker records.

    Returns one row per topic in landing: rows landed, distinct ids curated
    and quarantined by this run, and the exact total of the curated amounts.
    The reviewer gets this run's curated rows in bounded batches; when it
    fails, a note is stored and everything else stays as it is.
    """
    review_due(spark, lake, reviewer)
    tables = lake_folders(spark, lake)

    def held(name, schema):
        return read_folders(spark, tables.get(name, []), schema)

    landed = write_folder(not_landed_yet(records, held("landing", LANDING)), lake, "landing")
    landing = held("landing", LANDING).unionByName(read_folders(spark, [landed], LANDING))
    run = staged(curate(landing, held("history", HISTORY), held("quarantine", QUARANTINE)))
    parts = split_run(run)
    written = {"landing": landed,
               "history": write_folder(parts.history_rows, lake, "history"),
               "quarantine": write_folder(parts.quarantine_rows, lake, "quarantine")}
    written["unreviewed"] = written["history"]
    publish(spark, lake, {name: [*tables.get(name, []), folder] for name, folder in written.items()})
    review_due(spark, lake, reviewer)
    return topic_report(landing, read_folders(spark, [landed], LANDING), run)


def topic_report(landing: DataFrame, landed: DataFrame, run: DataFrame) -> DataFrame:
    """What a run did, by topic; topics without news have zeros."""
    ok = F.col("reject_reason").isNull()
    news = landed.groupBy("source_topic").agg(F.count(F.lit(1)).alias("landed"))
    done = run.groupBy("source_topic").agg(
        F.count_if(ok).alias("curated"), F.count_if(~ok).alias("quarantined"),
        sum_cents(F.when(ok, F.col("amount"))).alias("total_amount"))
    return (landing.select("source_topic").distinct().join(news, "source_topic", "left")
            .join(done, "source_topic", "left")
            .select("source_topic", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                      for c in ("landed", "curated", "quarantined")],
                    F.coalesce("total_amount", F.lit(0).cast(CENTS)).alias("total_amount")))


def stored_lake(spark: SparkSession, data_dir: str) -> str:
    """A new lake whose landing and history start with the stored tables, read where they lie."""
    lake = work_dir(spark, "lake")
    publish(spark, lake, {"landing": [table_path(data_dir, "landed_messages")],
                          "history": [table_path(data_dir, "structured_history")]})
    return lake


def scheduled_run(spark: SparkSession, root: str) -> DataFrame:
    """One whole cycle over the stored landing, history and pending records, reported per topic."""
    prepare_session(spark)
    return run_cycle(spark, stored_lake(spark, root), read_table(spark, root, "feed_records"))
