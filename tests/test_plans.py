"""Plan shape of the hot path: narrow, JVM-only, one parse per payload."""

from __future__ import annotations

import re

from feedforge.operators.enforce import accepted, enforce, enforce_schema
from feedforge.operators.curate import curate
from feedforge.operators.incremental import run_report
from feedforge.plans import curation, feeds, spend
from feedforge.sources.tables import read_parquet, read_table, table_path
from feedforge.schemas import LANDING, QUARANTINE


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _landing(spark, sf):
    return read_parquet(spark, table_path(sf, "landed_messages"), LANDING)


def test_enforcement_is_narrow_and_parses_once(spark, sf_small):
    plan = _plan(accepted(enforce(_landing(spark, sf_small))).filter("amount > 10"))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert len(re.findall(r"VariantExpressionEvalUtils.*?parseJson", plan)) == 1


def test_history_projection_prunes_the_scan(spark, sf_small):
    df = enforce_schema(_landing(spark, sf_small)).select("merchant_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "event_ts" not in scan


def test_heavy_queries_never_gather_rows_into_one_partition(spark, sf_small):
    jobs = [spend.merchant_totals, spend.user_velocity, spend.amount_anomalies,
            spend.user_daily_spend, spend.top_merchants_daily, feeds.offset_gaps,
            feeds.feed_reconciliation, curation.audit_batches, curation.unprocessed_rows]
    for job in jobs:
        df = job(spark, sf_small)
        df.count()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan, job.__name__


def test_daily_top_k_is_cut_in_every_task_before_the_day_shuffle(spark, sf_small):
    plan = spend.top_merchants_daily(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"WindowGroupLimit \[day#\d+\].*row_number\(\), 10, Partial", plan)


def test_curation_shuffles_no_accepted_payload(spark, sf_small):
    """The payload meets an exchange only after it was emptied for accepted rows."""
    landing, history = _landing(spark, sf_small), read_table(spark, sf_small, "structured_history")
    skipped = spark.createDataFrame([], QUARANTINE)
    for df in (curate(landing, history, skipped).drop("raw_payload"), run_report(landing, history, skipped)):
        plan = df._jdf.queryExecution().executedPlan()
        exchanged = [line for line in plan.toString().splitlines() if re.search(r"\bJoin|HashAggregate", line)]
        assert exchanged
        scans = {m for m in re.findall(r"raw_payload#\d+", next(
            line for line in plan.toString().splitlines() if "FileScan" in line and "raw_payload" in line))}
        for node in exchanged:
            assert not any(column in node for column in scans)
        joins = plan.toString().split("Generate")[0]
        assert "LeftAnti" in joins  # above the extraction, so no payload reaches it
