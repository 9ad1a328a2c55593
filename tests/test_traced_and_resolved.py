"""Lineage, merchant identities, first purchases and sessions against plain Python over the same rows."""

from __future__ import annotations

import collections
import json

import pytest

from feedforge.operators.lineage import history_lineage
from feedforge.operators.sessions import encode_sessions, session_records
from feedforge.plans import curation, graphs, spend
from feedforge.schemas import HISTORY
from feedforge.sources.tables import read_table
from tests.brute_force import enforce_row, landed_id, position_of, risks, transactions
from tests.helpers import T0, landing_rows

DEFAULTED = ("Unknown", "None")


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def case(request, spark):
    sf = request.getfixturevalue(request.param)
    return sf, read_table(spark, sf, "landed_messages").collect()


def test_history_lineage(spark, case):
    sf, landed = case
    sources, times = {}, collections.defaultdict(list)
    for r in landed:
        sources[landed_id(r)] = r
        times[landed_id(r)] += [r.event_ts] if r.event_ts else []
    expected = collections.Counter()
    for h in read_table(spark, sf, "structured_history").collect():
        r = sources.get(h.raw_ref_id)
        if r is None:
            trace = (None, None, None, None, "no_id" if h.raw_ref_id is None else "no_source")
        else:
            reason, _, *values = enforce_row(r.source_topic, r.raw_payload)
            status = ("source_rejected" if reason else
                      "ok" if values == [h.user_id, h.merchant_id, h.amount] else "values_differ")
            trace = (*position_of(r), min(times[h.raw_ref_id], default=None), status)
        expected[(*h, *trace)] += 1
    assert collections.Counter(map(tuple, curation.history_lineage(spark, sf).collect())) == expected


def test_lineage_of_every_status(spark):
    # Landed messages and history rows made up for the test.
    good, bad = '{"user_id":"u","merchant_id":"m","amount":1.5}', '{"user_id":'
    landing = landing_rows(spark, [("redis-tx-topic", good), ("redis-tx-topic", good), ("redis-tx-topic", bad)])
    landing = landing.union(landing)  # replays share their ids
    first, second, broken = sorted({(r.source_offset, landed_id(r)) for r in landing.collect()})
    rows = [(first[1], "u", "m", 1.5), (first[1], "u", "m", 1.5), (second[1], "U", "m", 1.5),
            (broken[1], "u", "m", 1.5), ("f" * 32, "u", "m", 1.5), (None, "u", "m", 1.5), (None, "u", "m", 1.5)]
    history = spark.createDataFrame([(*r, T0) for r in rows], HISTORY)
    got = collections.Counter((r.status, r.source_offset) for r in history_lineage(history, landing).collect())
    assert got == {("ok", 0): 2, ("values_differ", 1): 1, ("source_rejected", 2): 1, ("no_source", None): 1,
                   ("no_id", None): 2}


def test_merchant_resolution(spark, case):
    sf, landed = case
    names = collections.defaultdict(set)
    requests = read_table(spark, sf, "tx_requests").collect()
    for r in requests:
        names[r.merchant_name].add(r.merchant_id)
    ids = {r.merchant_id for r in requests}

    def resolved(text):
        if text in ids:
            return text, "id"
        held = names.get(text, ())
        return (min(held), "name") if len(held) == 1 else (None, "ambiguous" if held else "none")

    expected = {(*p, merchant, *resolved(merchant)) for p, (_, _, merchant, _, _) in transactions(landed).items()}
    got = spend.merchant_resolution(spark, sf).collect()
    assert len(got) == len(expected)
    assert set(map(tuple, got)) == expected


def test_merchant_first_seen(spark, case):
    sf, landed = case
    times = collections.defaultdict(list)
    for _, user, merchant, _, event_ts in transactions(landed).values():
        if event_ts is not None and user not in DEFAULTED:
            times[user, merchant].append(event_ts)
    got = {(r.user_id, r.merchant_id): (r.first_ts, r.last_ts) for r in spend.merchant_first_seen(spark, sf).collect()}
    assert got == {pair: (min(t), max(t)) for pair, t in times.items()}


def test_encoded_sessions_decode_to_the_same_fields(spark, case):
    sf, _ = case
    decoded = session_records(read_table(spark, sf, "session_entries"))
    before = {r.key: r for r in decoded.collect() if r.value_ok and r.customer_id is not None}
    encoded = graphs.encode_session(spark, sf)
    rows = encoded.collect()
    assert {r.entry for r in rows} == set(before) and len(rows) == len(before)
    fields = ["customer_id", "ip_address", "device_id", "current_page", "cart"]
    after = {r.entry: r for r in session_records(encoded).join(encoded.select("key", "entry"), "key").collect()}
    for r in rows:
        was, value = before[r.entry], json.loads(r.value)
        assert r.key == "session:active:" + was.customer_id
        assert set(value) == {*fields[:4], "items_in_cart"}
        assert [value[f] for f in fields[:4]] == [was[f] for f in fields[:4]]
        assert (None if value["items_in_cart"] is None else json.loads(value["items_in_cart"])) == was.cart
        assert [after[r.entry][f] for f in fields] == [was[f] for f in fields]


def test_awkward_carts_survive_two_encodings(spark):
    cart = ['a"b', "back\\slash", "line\nbreak", "", "é漢", "a\"b"]  # made up for the test
    rows = [(str(i), True, f"c{i}", None, "d", "", c) for i, c in enumerate([cart, [], None])]
    sessions = spark.createDataFrame(rows, "key STRING, value_ok BOOLEAN, customer_id STRING, ip_address STRING, "
                                           "device_id STRING, current_page STRING, cart ARRAY<STRING>")
    back = {r.customer_id: r.cart for r in session_records(encode_sessions(sessions)).collect()}
    assert back == {"c0": cart, "c1": [], "c2": None}


def test_session_guardrail(spark, case):
    sf, _ = case
    risk = risks(read_table(spark, sf, "graph_vertices").collect())
    users = collections.defaultdict(set)
    for e in read_table(spark, sf, "graph_edges").collect():
        users[e.type, e.dst].add(e.src)

    def others(kind, identifier, customer):
        rest = users.get((kind, identifier), set()) - {customer}
        return len(rest), max((risk[c] for c in rest if risk.get(c) is not None), default=None)

    expected = set()
    for s in session_records(read_table(spark, sf, "session_entries")).collect():
        if s.value_ok and s.customer_id is not None:
            expected.add((s.key, s.customer_id, s.current_page, risk.get(s.customer_id),
                          *others("ACCESSED_FROM", s.ip_address, s.customer_id),
                          *others("REGISTERED_DEVICE", s.device_id, s.customer_id)))
    got = graphs.session_guardrail(spark, sf).collect()
    assert len(got) == len(expected)
    assert set(map(tuple, got)) == expected
