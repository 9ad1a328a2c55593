"""Jobs of the incremental curation step and its history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.operators import audit as A
from feedforge.operators import incremental as I
from feedforge.operators.lineage import history_lineage as trace_history
from feedforge.session import prepare_session
from feedforge.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    prepare_session(spark)
    return read_table(spark, root, "landed_messages"), read_table(spark, root, "structured_history")


def processed_ids(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return I.processed_ids(read_table(spark, root, "structured_history"))


def unprocessed_rows(spark: SparkSession, root: str) -> DataFrame:
    landing, history = _inputs(spark, root)
    return I.unprocessed_rows(landing, history)


def next_batch(spark: SparkSession, root: str) -> DataFrame:
    landing, history = _inputs(spark, root)
    return I.next_batch(landing, 10, history)


def run_report(spark: SparkSession, root: str) -> DataFrame:
    landing, history = _inputs(spark, root)
    return I.run_report(landing, history)


def audit_batches(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return A.audit_batches(read_table(spark, root, "structured_history"))


def latest_history(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return A.latest_history(read_table(spark, root, "structured_history"))


def history_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Every curated row traced to the landed message it came from."""
    landing, history = _inputs(spark, root)
    return trace_history(history, landing)
