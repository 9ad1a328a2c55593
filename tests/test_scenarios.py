"""Multi-run curation scenarios and the reviewer hand-off."""

from __future__ import annotations

import datetime as dt
import json

from feedforge.operators import audit as A
from feedforge.operators.incremental import next_batch, unprocessed_rows
from feedforge.plans.stores import curate_into
from feedforge.schemas import HISTORY
from tests.helpers import T0, landing_rows

KV = "redis-tx-topic"


def _valid(i):
    return (KV, '{"user_id":"U%d","merchant_id":"M1","amount":%d.5}' % (i, i))


def test_limit_of_ten_gives_runs_of_ten_ten_five(spark, scratch):
    landing = landing_rows(spark, [_valid(i) for i in range(25)])
    history = spark.createDataFrame([], HISTORY)
    sizes = []
    for _ in range(4):
        done = history.unionByName(spark.read.schema(HISTORY).parquet(f"{scratch}/h")) \
            if sizes else history
        batch = next_batch(unprocessed_rows(landing, done), 10)
        taken = landing.join(batch.select("source_offset"), "source_offset", "left_semi")
        run = curate_into(spark, taken, done, f"{scratch}/h", f"{scratch}/q")
        sizes.append(run.history_rows.count())
        assert run.report.first().status == ("nothing_new" if sizes[-1] == 0 else "processed")
    assert sizes == [10, 10, 5, 0]


def test_corrupt_rows_do_not_block_the_queue(spark, scratch):
    # Ten corrupt messages at the head of the landing order, then a valid one (made up for the test).
    rows = [(KV, '{"amount":', T0, 0, i, T0) for i in range(10)]
    rows.append((KV, '{"user_id":"u","amount":1}', T0 + dt.timedelta(seconds=1), 0, 10, T0))
    landing = landing_rows(spark, rows)
    empty = spark.createDataFrame([], HISTORY)
    for expected_status, expected_rows in (("nothing_parsed", 0), ("processed", 1)):
        quarantine_seen = spark.read.parquet(f"{scratch}/q").select("raw_ref_id") \
            if expected_rows else None
        todo = unprocessed_rows(landing, empty, *( [quarantine_seen] if quarantine_seen else []))
        batch = next_batch(todo, 10)
        taken = landing.join(batch.select("source_offset"), "source_offset", "left_semi")
        run = curate_into(spark, taken, empty, f"{scratch}/h", f"{scratch}/q")
        assert run.report.first().status == expected_status
        assert run.history_rows.count() == expected_rows


def test_identical_messages_keep_distinct_ids(spark, scratch):
    body = '{"user_id":"u","merchant_id":"m","amount":2}'
    landing = landing_rows(spark, [(KV, body), (KV, body)])
    run = curate_into(spark, landing, spark.createDataFrame([], HISTORY), f"{scratch}/h", f"{scratch}/q")
    ids = [r.raw_ref_id for r in run.history_rows.collect()]
    assert len(ids) == 2 and len(set(ids)) == 2


def test_failing_reviewer_leaves_history_and_marks_skipped(spark, scratch):
    landing = landing_rows(spark, [_valid(i) for i in range(3)])
    run = curate_into(spark, landing, spark.createDataFrame([], HISTORY), f"{scratch}/h", f"{scratch}/q")
    written = spark.read.schema(HISTORY).parquet(f"{scratch}/h")
    assert written.count() == 3

    def reviewer(batch_json):
        raise ConnectionError("reviewer unreachable")

    audit = A.audit_with_model(A.audit_batches(written), reviewer).collect()
    assert [r.status for r in audit] == ["skipped"]
    assert "reviewer unreachable" in audit[0].text
    assert spark.read.schema(HISTORY).parquet(f"{scratch}/h").count() == 3
    ok = A.audit_with_model(A.audit_batches(written), lambda j: "fine").collect()
    assert [(r.status, r.text) for r in ok] == [("reviewed", "fine")]
    assert run.report.first().accepted == 3


def test_audit_chunks_follow_id_order(spark):
    stamp = dt.datetime(2026, 3, 5, 1, 0, 0, tzinfo=dt.timezone.utc)
    rows = [("%032x" % (i * 7919 % 1201), "u%d" % (i % 3), "m", float(i), stamp) for i in range(1201)]
    rows += [(None, "u", "m", 1.0, stamp), ("a" * 32, "x", "y", 2.0, stamp + dt.timedelta(hours=1))]
    history = spark.createDataFrame(rows, HISTORY)
    out = {(r.structured_at, r.chunk): r for r in A.audit_batches(history, chunk_rows=500).collect()}
    first_run = sorted([r for r in rows if r[4] == stamp],
                       key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2], r[3]))
    got = []
    for chunk in (1, 2, 3):
        row = out[(stamp.replace(tzinfo=None), chunk)]
        items = json.loads(row.batch_json)
        assert row.rows == len(items)
        got += [(x["raw_ref_id"], x["user_id"], x["merchant_id"], x["amount"]) for x in items]
    assert [len(json.loads(out[k].batch_json)) for k in sorted(out, key=lambda k: (str(k[0]), k[1]))] \
        == [500, 500, 202, 1]
    assert got == [r[:4] for r in first_run]
    assert json.loads(out[sorted(out, key=lambda k: str(k[0]))[-1]].batch_json)[0]["structured_at"] \
        == "2026-03-05 02:00:00"
