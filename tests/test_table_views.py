"""Table-level queries against plain-Python statements over the same rows."""

from __future__ import annotations

import collections
import decimal
import json
import re

import pytest

from feedforge.plans import feeds, graphs, landing, producers, spend
from feedforge.sources.tables import read_table
from tests.brute_force import enforce_row, id_text, amount_of, parse_strict

FENCE_OPEN = re.compile(r"^```(?:[A-Za-z]+(?=[ \t]*(?:\r?\n|$)))?")
EDGE = " \t\n\r\f\v"


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def sf(request):
    return request.getfixturevalue(request.param)


def _parsed(text):
    if text is None:
        return False, None
    try:
        return True, parse_strict(text)
    except (ValueError, RecursionError):
        return False, None


def _kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def test_parse_payload_and_detect_shape(spark, sf):
    rows = read_table(spark, sf, "landed_messages").collect()
    expected = collections.Counter()
    shapes = collections.Counter()
    for r in rows:
        ok, v = _parsed(r.raw_payload)
        keys = tuple(sorted(v)) if ok and isinstance(v, dict) else None
        expected[(ok, _kind(v) if ok else None, keys)] += 1
        if ok and isinstance(v, dict):
            shapes[(r.source_topic, enforce_row(r.source_topic, r.raw_payload)[1]
                    or ("graph" if r.source_topic == "neo4j-tx-topic" or "payload" in v else
                        "document" if r.source_topic == "mongo-tx-topic" or "tx_id" in v else "keyvalue"))] += 1
    got = collections.Counter(
        (r.parsed, r.root_type, tuple(r.root_keys) if r.root_keys is not None else None)
        for r in landing.parse_payload(spark, sf).collect())
    assert got == expected
    got_shapes = collections.Counter((r.source_topic, r.shape) for r in landing.detect_shape(spark, sf).collect())
    assert got_shapes == shapes


def test_extracts_split_the_accepted_rows(spark, sf):
    rows = read_table(spark, sf, "landed_messages").collect()
    by_shape = collections.Counter()
    for r in rows:
        e = enforce_row(r.source_topic, r.raw_payload)
        if e[0] is None:
            by_shape[(e[1], e[2], e[3], e[4])] += 1
    got = collections.Counter()
    for shape, job in (("graph", landing.extract_graph), ("document", landing.extract_document),
                       ("keyvalue", landing.extract_keyvalue)):
        for r in job(spark, sf).collect():
            got[(shape, r.user_id, r.merchant_id, r.amount)] += 1
    assert got == by_shape


def test_duplicate_tx_ids(spark, sf):
    rows = read_table(spark, sf, "landed_messages").collect()
    positions, bodies = collections.defaultdict(set), collections.defaultdict(set)
    for r in rows:
        ok, v = _parsed(r.raw_payload)
        if ok and isinstance(v, dict) and isinstance(v.get("tx_id"), str):
            positions[v["tx_id"]].add((r.source_topic, r.source_partition, r.source_offset))
            bodies[v["tx_id"]].add(r.raw_payload)
    expected = {t: (len(p), len(bodies[t])) for t, p in positions.items() if len(p) > 1}
    got = {r.tx_id: (r.positions, r.bodies) for r in feeds.duplicate_tx_ids(spark, sf).collect()}
    assert got == expected


def _sessions(spark, sf):
    out = {}
    for r in read_table(spark, sf, "session_entries").collect():
        ok, v = _parsed(r.value)
        ok = ok and isinstance(v, dict)
        fields = {f: (v.get(f) if ok and isinstance(v.get(f), str) else None)
                  for f in ("customer_id", "ip_address", "device_id", "current_page")}
        cart = None
        text = v.get("items_in_cart") if ok else None
        if isinstance(text, str):
            good, items = _parsed(text)
            if good and isinstance(items, list) and all(isinstance(x, str) for x in items):
                cart = items
        prefix = "session:active:"
        out[r.key] = dict(customer_key=r.key[len(prefix):] if r.key.startswith(prefix) else None,
                          value_ok=ok, cart=cart, **fields)
    return out


def test_session_tables(spark, sf):
    expected = _sessions(spark, sf)
    got = {r.key: dict(customer_key=r.customer_key, value_ok=r.value_ok, cart=r.cart,
                       customer_id=r.customer_id, ip_address=r.ip_address, device_id=r.device_id,
                       current_page=r.current_page)
           for r in graphs.session_records(spark, sf).collect()}
    assert got == expected
    edges = set()
    carts = collections.defaultdict(lambda: [set(), 0])
    for key, s in expected.items():
        if s["value_ok"] and s["customer_id"] is not None:
            if s["ip_address"]:
                edges.add((s["customer_id"], s["ip_address"], "ACCESSED_FROM"))
            if s["device_id"]:
                edges.add((s["customer_id"], s["device_id"], "REGISTERED_DEVICE"))
        for sku in s["cart"] or []:
            carts[sku][0].add(key)
            carts[sku][1] += 1
    assert {tuple(r) for r in graphs.identity_graph(spark, sf).collect()} == edges
    assert {r.sku: (r.sessions, r.units) for r in graphs.cart_items(spark, sf).collect()} == \
        {k: (len(v[0]), v[1]) for k, v in carts.items()}
    known = {(e.src, e.dst, e.type) for e in read_table(spark, sf, "graph_edges").collect()}
    unknown = {}
    for key, s in expected.items():
        if s["value_ok"] and s["customer_id"] is not None:
            dev = s["device_id"] is not None and (s["customer_id"], s["device_id"], "REGISTERED_DEVICE") in known
            ip = s["ip_address"] is not None and (s["customer_id"], s["ip_address"], "ACCESSED_FROM") in known
            if not (dev and ip):
                unknown[key] = (s["customer_id"], s["device_id"], s["ip_address"], dev, ip)
    got_unknown = {r.key: (r.customer_id, r.device_id, r.ip_address, r.device_known, r.ip_known)
                   for r in graphs.session_unknown_devices(spark, sf).collect()}
    assert got_unknown == unknown


def test_transaction_graph_and_lag_quantiles(spark, sf):
    rows = read_table(spark, sf, "landed_messages").collect()
    best = {}
    lags = collections.defaultdict(list)
    for r in rows:
        if r.event_ts is not None:
            lags[(r.source_topic, r.landed_at.date())].append((r.landed_at - r.event_ts).total_seconds())
        e = enforce_row(r.source_topic, r.raw_payload)
        if e[0] is None:
            key = (r.source_topic, r.source_partition, r.source_offset)
            cand = (r.landed_at, e[2], e[3], e[4])
            best[key] = min(best.get(key, cand), cand)
    pairs = collections.defaultdict(lambda: [0, decimal.Decimal(0)])
    for _, u, m, a in best.values():
        pairs[(u, m)][0] += 1
        pairs[(u, m)][1] += decimal.Decimal(repr(a)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
    got = {(r.src, r.dst): [r.tx_count, r.total_amount] for r in spend.transaction_graph(spark, sf).collect()}
    assert got == {k: v for k, v in pairs.items()}
    for r in feeds.landing_lag_quantiles(spark, sf).collect():
        values = sorted(lags[(r.source_topic, r.day)])
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(values, 1) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= max(1, 0.01 * len(values))


def _clean(text):
    t = text.strip(EDGE)
    t = FENCE_OPEN.sub("", t, count=1)
    if t.endswith("```"):
        t = t[:-3]
    return t.strip(EDGE)


REQUIRED = {
    "Graph (Neo4j)": [("payload", "start", "id"), ("payload", "end", "id"), ("payload", "properties", "amount")],
    "Document (MongoDB)": [("tx_id",), ("user", "id"), ("merchant", "name"), ("amount",)],
}
FLAT = [("user_id",), ("merchant_id",), ("amount",)]


def _present(obj, path):
    for k in path:
        if not isinstance(obj, dict) or k not in obj:
            return False, None
        obj = obj[k]
    return True, obj


def test_validate_envelope(spark, sf):
    expected = {}
    for r in read_table(spark, sf, "model_replies").collect():
        ok, v = _parsed(_clean(r.reply_text))
        paths = REQUIRED.get(r.mode, FLAT)
        if not (ok and isinstance(v, dict)):
            expected[r.reply_id] = ("error", None, None, None)
            continue
        missing = [".".join(p) for p in paths if not _present(v, p)[0]]
        user = _present(v, ("user", "id") if r.mode == "Document (MongoDB)" else paths[0])[1]
        good, amount = amount_of(_present(v, paths[-1])[1]) if not missing else (False, None)
        if _present(v, paths[-1])[0] and _present(v, paths[-1])[1] is None:
            good = False
        if not missing and good:
            expected[r.reply_id] = ("success", id_text(user), amount, [])
        else:
            expected[r.reply_id] = ("error", None, None, missing)
    got = {r.reply_id: (r.status, r.user, r.amount, r.missing)
           for r in producers.validate_envelope(spark, sf).collect()}
    assert got == expected
    published = producers.publish_model_replies(spark, sf).collect()
    assert len(published) == len(expected)
    for r in published:
        if r.status == "success":
            assert isinstance(json.loads(r.value), dict) and r.topic.endswith("-tx-topic")
        else:
            assert r.error and r.value is None and r.topic is None
