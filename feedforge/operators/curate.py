"""One curation run: skip what is done, enforce, append history, quarantine the rest.

The run is idempotent: ids already in history or quarantine are skipped, so
retrying a run that failed after its writes appends nothing the second time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.operators.enforce import run_time
from feedforge.operators.incremental import handled_rows, report_of, without_ids
from feedforge.schemas import HISTORY_COLUMNS, QUARANTINE


@dataclass
class CurationRun:
    history_rows: DataFrame
    quarantine_rows: DataFrame
    report: DataFrame


QUARANTINE_COLUMNS = [f.name for f in QUARANTINE.fields]


def curate(landing: DataFrame, history: DataFrame, quarantine: DataFrame,
           structured_at: Column | None = None) -> DataFrame:
    """Every not-yet-handled id once, enforced, with the run time.

    Returns one row per id with the history columns plus ``reject_reason``
    and the quarantine's payload columns; split it with :func:`split_run`.
    Rows sharing an id are exact replays, so any one of them will do.
    """
    stamp = structured_at if structured_at is not None else run_time()
    todo = without_ids(handled_rows(landing), history, quarantine).distinct()
    return todo.withColumn("structured_at", stamp.cast("timestamp"))


def split_run(run: DataFrame) -> CurationRun:
    ok = run.filter(F.col("reject_reason").isNull())
    bad = run.filter(F.col("reject_reason").isNotNull())
    counts = run.agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    return CurationRun(ok.select(*HISTORY_COLUMNS), bad.select(*QUARANTINE_COLUMNS),
                       report_of(counts))
