"""Jobs that write: curation runs, snapshot loads, compaction, repairs and exports.

Each job writes under a fresh folder of the shared work area (see
:func:`feedforge.session.work_dir`), never into its input tables, and
returns what it wrote, read back.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.operators.audit import audit_batches, audit_with_model
from feedforge.operators.audit import history_dedup as dedup_history
from feedforge.operators.curate import CurationRun, curate, split_run
from feedforge.operators.enforce import run_time
from feedforge.operators.lineage import rebuilt_history, without_source
from feedforge.schemas import HISTORY, LANDING, ORDER_DOC, QUARANTINE
from feedforge.session import prepare_session, staged, work_dir
from feedforge.sources.history import history_append, history_scan
from feedforge.sources.lake import lake_folders, publish, read_lake, write_folder
from feedforge.sources.snapshots import appended_files, current_paths, read_current, replace_dataset
from feedforge.sources.tables import read_parquet, read_table, table_path

LANDING_FILE_ROWS = 1_000_000


def curate_into(spark: SparkSession, landing: DataFrame, base_history: DataFrame,
                history_path: str, quarantine_path: str, fmt: str = "parquet",
                reviewer: Callable[[str], str] | None = None, review_path: str | None = None) -> CurationRun:
    """Run one curation over ``landing`` against the history so far.

    The history so far is ``base_history`` plus what earlier runs appended at
    ``history_path``.  The run's rows are staged once in the shared
    checkpoint folder, so the appended rows, the quarantine and the report
    all come from the same evaluation and one run time.

    With a ``reviewer``, the rows just appended go to it in batches, and its
    comments, or notes of its failures, are appended at ``review_path``.
    History is written first, so a failing reviewer never costs any rows.
    """
    history = base_history.select(*HISTORY.fieldNames()).unionByName(
        history_scan(spark, history_path, fmt))
    quarantine = read_parquet(spark, quarantine_path, QUARANTINE)
    run = curate(landing, history, quarantine).checkpoint(eager=True)
    parts = split_run(run)
    history_append(parts.history_rows, history_path, fmt)
    if not parts.quarantine_rows.isEmpty():
        parts.quarantine_rows.write.mode("append").parquet(quarantine_path)
    if reviewer is not None:
        audit_with_model(audit_batches(parts.history_rows), reviewer).write.mode("append").parquet(review_path)
    return parts


def curate_batch(spark: SparkSession, root: str) -> DataFrame:
    """Curate the whole backlog once; returns the rows appended to history."""
    prepare_session(spark)
    out = work_dir(spark, "curation")
    parts = curate_into(spark, read_table(spark, root, "landed_messages"),
                        read_table(spark, root, "structured_history"),
                        f"{out}/history", f"{out}/quarantine")
    return parts.history_rows


def snapshot_replace(spark: SparkSession, root: str) -> DataFrame:
    """Load the order snapshot into a store twice; the store equals the snapshot."""
    prepare_session(spark)
    target = work_dir(spark, "order-store")
    snapshot = read_table(spark, root, "order_docs")
    replace_dataset(snapshot, target)
    replace_dataset(snapshot, target)
    return read_current(spark, target, ORDER_DOC)


def landing_compaction(spark: SparkSession, root: str,
                       rows_per_file: int = LANDING_FILE_ROWS) -> DataFrame:
    """Rewrite landing into files of up to ``rows_per_file`` rows, swapped in at once."""
    prepare_session(spark)
    landing = read_parquet(spark, table_path(root, "landed_messages"), LANDING)
    return compact(spark, landing, work_dir(spark, "landing-compacted"), rows_per_file)


def compact(spark: SparkSession, landing: DataFrame, target: str,
            rows_per_file: int = LANDING_FILE_ROWS, replaces: list[str] | None = None) -> DataFrame:
    """Load ``landing`` into ``target`` in broker order, in files of up to ``rows_per_file`` rows."""
    files = max(1, math.ceil(landing.count() / rows_per_file))
    ordered = landing.repartitionByRange(files, "source_topic", "source_partition", "source_offset")
    replace_dataset(ordered.sortWithinPartitions("source_topic", "source_partition",
                                                 "source_offset"),
                    target, max_records_per_file=rows_per_file, replaces=replaces)
    return read_current(spark, target, LANDING)


def compact_in_place(spark: SparkSession, target: str, rows_per_file: int = LANDING_FILE_ROWS) -> DataFrame:
    """Compact a landing folder that jobs and streams go on reading and landing into.

    Rows landed while this runs, or later, stay visible beside the compacted
    ones.  Streams that read the folder see the files as they were landed.
    """
    files = appended_files(spark, target)
    paths = current_paths(spark, target, files)
    if not paths:
        return read_current(spark, target, LANDING)
    return compact(spark, spark.read.schema(LANDING).parquet(*paths), target, rows_per_file, files)


def history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Repair history: one row per id, replacing the table as a new version."""
    prepare_session(spark)
    target = work_dir(spark, "history-repaired")
    replace_dataset(dedup_history(read_table(spark, root, "structured_history")), target)
    return read_current(spark, target, HISTORY)


def rebuild_history(spark: SparkSession, lake: str) -> DataFrame:
    """Replace the lake's ``history`` by what its ``landing`` gives, setting aside rows without a valid source.

    The new history and the rows set aside are published in one step.  Returns
    the new rows with their status and the time of their former curation.
    """
    history = read_lake(spark, lake, "history", HISTORY)
    rebuilt = staged(rebuilt_history(read_lake(spark, lake, "landing", LANDING), history, run_time()))
    aside = write_folder(without_source(history, rebuilt), lake, "set_aside")
    written = write_folder(rebuilt.select(*HISTORY.fieldNames()), lake, "history")
    publish(spark, lake, {"history": [written],
                          "set_aside": [*lake_folders(spark, lake).get("set_aside", []), aside]})
    return rebuilt


def history_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the stored history from everything landed, as a new table."""
    prepare_session(spark)
    lake = work_dir(spark, "history-rebuilt")
    publish(spark, lake, {"landing": [table_path(root, "landed_messages")],
                          "history": [table_path(root, "structured_history")]})
    return rebuild_history(spark, lake)


def history_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write history as a headed CSV folder in two appends and read it back."""
    prepare_session(spark)
    target = work_dir(spark, "history-csv") + "/history"
    history = read_table(spark, root, "structured_history")
    half = F.pmod(F.hash(F.col("raw_ref_id"), F.col("user_id"), F.col("amount")), F.lit(2))
    history_append(history.filter(half == 0), target, "csv")
    history_append(history.filter(half == 1), target, "csv")
    return history_scan(spark, target, "csv")
