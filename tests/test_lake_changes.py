"""Changes of several tables at once: the scheduled cycle and the identity graph, stopped and run again."""

from __future__ import annotations

import collections
import json

import pytest

from feedforge.operators import sessions
from feedforge.plans import cycle, graphs, stores
from feedforge.schemas import EDGE, HISTORY, LANDING, QUARANTINE, VERTEX
from feedforge.sources import lake as L
from feedforge.sources.tables import read_table, table_path
from tests.brute_force import cents, enforce_row, landed_id

STORES = {"landing": LANDING, "history": HISTORY, "quarantine": QUARANTINE}
REVIEWS = cycle.AUDIT_RESULT


def stored(spark, lake, name, schema):
    return L.read_lake(spark, lake, name, schema).collect()


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
def test_a_cycle_reports_what_it_did(spark, request, tables):
    sf = request.getfixturevalue(tables)
    lake = cycle.stored_lake(spark, sf)
    done = {r.raw_ref_id for r in read_table(spark, sf, "structured_history").collect()}
    before = read_table(spark, sf, "landed_messages")
    held = {(r.source_topic, r.source_partition, r.source_offset) for r in before.collect()}
    pending = {(r.topic, r.partition, r.offset) for r in read_table(spark, sf, "feed_records").collect()} - held
    records = read_table(spark, sf, "feed_records")
    report = {r.source_topic: r[1:] for r in cycle.run_cycle(spark, lake, records).collect()}

    landing = stored(spark, lake, "landing", LANDING)
    assert len(landing) == before.count() + len(pending)
    landed = collections.Counter(topic for topic, _, _ in pending)
    todo = {landed_id(r): r for r in landing if landed_id(r) not in done}
    outcome = {i: (r.source_topic, enforce_row(r.source_topic, r.raw_payload)) for i, r in todo.items()}
    for topic in {r.source_topic for r in landing}:
        results = [e for t, e in outcome.values() if t == topic]
        good = [e[4] for e in results if e[0] is None]
        assert report[topic] == (landed[topic], len(good), len(results) - len(good), sum(map(cents, good)))
    assert set(report) == {r.source_topic for r in landing}

    again = cycle.run_cycle(spark, lake, records).collect()
    assert {r.source_topic for r in again} == set(report)
    assert all(tuple(r[1:]) == (0, 0, 0, 0) for r in again)


class Stopped(Exception):
    """Stands for a run that is killed."""


@pytest.mark.parametrize("step", [0, 2, 3, 4])
def test_a_stopped_cycle_is_finished_by_the_next(spark, sf_small, monkeypatch, step):
    """Whatever write a run stops after, the next adds nothing twice and loses no review."""
    lake = cycle.stored_lake(spark, sf_small)
    records = read_table(spark, sf_small, "feed_records")
    writes = []

    def stopping(function):
        def run(*args):
            result = function(*args)
            writes.append(function.__name__)
            if len(writes) == step + 1:
                raise Stopped
            return result
        return run

    with monkeypatch.context() as patched:
        patched.setattr(cycle, "write_folder", stopping(L.write_folder))
        patched.setattr(cycle, "publish", stopping(L.publish))
        try:
            cycle.run_cycle(spark, lake, records)
        except Stopped:
            pass
    cycle.run_cycle(spark, lake, records)

    landing = stored(spark, lake, "landing", LANDING)
    old = read_table(spark, sf_small, "landed_messages")
    positions = records.selectExpr("topic", "partition", "offset").distinct().exceptAll(
        old.selectExpr("source_topic", "source_partition", "source_offset").distinct())
    assert len(landing) == old.count() + positions.count()
    done = {r.raw_ref_id for r in read_table(spark, sf_small, "structured_history").collect()}
    todo = {landed_id(r): enforce_row(r.source_topic, r.raw_payload)[0] for r in landing if landed_id(r) not in done}
    history = [r.raw_ref_id for r in stored(spark, lake, "history", HISTORY)]
    added = len(history) - read_table(spark, sf_small, "structured_history").count()
    assert added == sum(reason is None for reason in todo.values())
    quarantine = stored(spark, lake, "quarantine", QUARANTINE)
    assert sorted(r.raw_ref_id for r in quarantine) == sorted(i for i, reason in todo.items() if reason)
    comments = stored(spark, lake, "reviews", REVIEWS)
    assert sum(int(c.text.split()[0]) for c in comments) == added  # the reviewer counts its rows
    assert len({(c.structured_at, c.chunk) for c in comments}) == len(comments)
    assert not L.lake_folders(spark, lake).get("unreviewed")


def test_a_failing_reviewer_costs_no_rows(spark, sf_small):
    def failing(batch):
        raise ValueError(f"no opinion on {len(json.loads(batch))} rows")

    good, bad = cycle.stored_lake(spark, sf_small), cycle.stored_lake(spark, sf_small)
    records = read_table(spark, sf_small, "feed_records")
    expected = cycle.run_cycle(spark, good, records).collect()
    assert sorted(cycle.run_cycle(spark, bad, records, failing).collect()) == sorted(expected)
    for name, schema in STORES.items():
        assert len(stored(spark, good, name, schema)) == len(stored(spark, bad, name, schema))
    notes = stored(spark, bad, "reviews", REVIEWS)
    assert notes and all(n.status == "skipped" and "no opinion" in n.text for n in notes)


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
def test_the_refreshed_identity_graph(spark, request, tables):
    sf = request.getfixturevalue(tables)
    found = {tuple(r) for r in graphs.identity_graph(spark, sf).collect()}
    kinds = {"ACCESSED_FROM": "IPAddress", "REGISTERED_DEVICE": "Device"}
    ends = {(s, "Customer") for s, _, _ in found} | {(d, kinds[t]) for _, d, t in found}
    old = {(v.id, v.label) for v in read_table(spark, sf, "graph_vertices").collect()}
    links = collections.Counter()
    for s, d, _ in found | {(e.src, e.dst, e.type) for e in read_table(spark, sf, "graph_edges").collect()}:
        links.update({s, d})
    rows = graphs.identity_graph_refresh(spark, sf).collect()
    assert len(rows) == len(old | ends)
    assert {tuple(r) for r in rows} == {(i, label, (i, label) not in old, links[i]) for i, label in old | ends}


def test_sessions_merge_into_both_tables_at_once(spark, sf_small, scratch, monkeypatch):
    L.publish(spark, scratch, {"vertices": [table_path(sf_small, "graph_vertices")],
                               "edges": [table_path(sf_small, "graph_edges")]})
    records = sessions.session_records(read_table(spark, sf_small, "session_entries"))

    def sizes():
        return (L.read_lake(spark, scratch, "vertices", VERTEX).count(),
                L.read_lake(spark, scratch, "edges", EDGE).count())

    before, seen = sizes(), []

    def watched(*args):
        seen.append(sizes())  # all rows are written, none is published
        L.publish(*args)

    monkeypatch.setattr(graphs, "publish", watched)
    graphs.merge_sessions(spark, scratch, records)
    assert seen == [before] and all(a > b for a, b in zip(sizes(), before))
    merged = sizes()
    assert graphs.merge_sessions(spark, scratch, records).filter("is_new").isEmpty()
    assert sizes() == merged
    added = [v for v in L.read_lake(spark, scratch, "vertices", VERTEX).collect()
             if v.properties in ({"address": v.id}, {"hardware_id": v.id})]
    assert added


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
def test_a_rebuilt_history_follows_its_sources(spark, request, tables):
    sf = request.getfixturevalue(tables)
    lake = cycle.stored_lake(spark, sf)
    old = read_table(spark, sf, "structured_history").collect()
    times, values = collections.defaultdict(list), collections.defaultdict(set)
    for h in old:
        times[h.raw_ref_id].append(h.structured_at)
        values[h.raw_ref_id].add((h.user_id, h.merchant_id, h.amount))
    expected = {}
    for r in read_table(spark, sf, "landed_messages").collect():
        reason, _, *found = enforce_row(r.source_topic, r.raw_payload)
        if reason is None:
            i = landed_id(r)
            status = "added" if i not in times else "kept" if tuple(found) in values[i] else "corrected"
            expected[i] = (*found, min(times[i]) if i in times else None, status)
    rows = stores.rebuild_history(spark, lake).collect()
    assert len(rows) == len(expected)
    assert {r.raw_ref_id: (r.user_id, r.merchant_id, r.amount, r.curated_before, r.status) for r in rows} == expected
    assert all(r.structured_at == r.curated_before for r in rows if r.status != "added")
    aside = collections.Counter(map(tuple, stored(spark, lake, "set_aside", HISTORY)))
    assert aside == collections.Counter(tuple(h) for h in old if h.raw_ref_id not in expected)

    again = stores.rebuild_history(spark, lake).collect()
    assert {tuple(r)[:5] for r in again} == {tuple(r)[:5] for r in rows} and {r.status for r in again} == {"kept"}
    assert len(stored(spark, lake, "set_aside", HISTORY)) == sum(aside.values())
