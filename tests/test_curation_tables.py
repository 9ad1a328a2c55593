"""Curation over the stored tables against a plain-Python statement."""

from __future__ import annotations

import hashlib

import pytest

from feedforge.plans import curation, stores
from feedforge.sources.tables import read_table
from tests.brute_force import enforce_row


def _fingerprint(r) -> str:
    landed = r.landed_at.strftime("%Y-%m-%d %H:%M:%S.%f")
    payload = "None" if r.raw_payload is None else r.raw_payload
    text = f"{r.source_partition}:{r.source_offset}_{r.source_topic}_{payload}_{landed}"
    return hashlib.md5(text.encode("utf-8")).hexdigest()


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def backlog(request, spark):
    sf = request.getfixturevalue(request.param)
    done = {r.raw_ref_id for r in read_table(spark, sf, "structured_history").collect()
            if r.raw_ref_id is not None}
    todo = {}
    for r in read_table(spark, sf, "landed_messages").collect():
        rid = _fingerprint(r)
        if rid not in done:
            todo[rid] = enforce_row(r.source_topic, r.raw_payload)
    return sf, todo


def test_run_report_counts(spark, backlog):
    sf, todo = backlog
    report = curation.run_report(spark, sf).collect()
    assert len(report) == 1
    r = report[0]
    accepted = sum(1 for e in todo.values() if e[0] is None)
    assert (r.candidates, r.accepted, r.rejected) == (len(todo), accepted, len(todo) - accepted)
    assert r.status == ("nothing_new" if not todo else "nothing_parsed" if not accepted else "processed")


def test_curate_batch_appends_each_accepted_id_once(spark, backlog):
    sf, todo = backlog
    rows = stores.curate_batch(spark, sf).collect()
    expected = {rid: (e[2], e[3], e[4]) for rid, e in todo.items() if e[0] is None}
    assert {r.raw_ref_id: (r.user_id, r.merchant_id, r.amount) for r in rows} == expected
    assert len(rows) == len(expected)
    assert len({r.structured_at for r in rows}) == 1
    assert rows[0].structured_at.microsecond == 0
