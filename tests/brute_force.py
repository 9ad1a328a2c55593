"""Plain-Python statements of the enforcement rules, used as a brute-force check.

These run row by row on the driver over small test tables only; the library
itself never does this.
"""

from __future__ import annotations

import decimal
import hashlib
import json
import math
import re

GRAPH_TOPIC, DOCUMENT_TOPIC = "neo4j-tx-topic", "mongo-tx-topic"
NUMERIC = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
ABSENT = object()


def _reject_constant(name):
    raise ValueError(name)


def parse_strict(text):
    """The one JSON value of ``text``, or raise; repeated keys keep the last value."""
    return json.loads(text, object_pairs_hook=dict, parse_constant=_reject_constant)


def _get(obj, key):
    return obj.get(key, ABSENT) if isinstance(obj, dict) else ABSENT


def canonical(value) -> str:
    return json.dumps(value, separators=(",", ":"), sort_keys=True)


def id_text(node):
    if node is ABSENT:
        return "Unknown"
    if node is None:
        return "None"
    if isinstance(node, str):
        return node
    return canonical(node)


def amount_of(node):
    """(ok, value)."""
    if node is ABSENT:
        return True, 0.0
    if isinstance(node, bool):
        return True, 1.0 if node else 0.0
    if isinstance(node, (int, float)):
        v = float(node)
        return (math.isfinite(v), v)
    if isinstance(node, str):
        t = node.strip(" \t\n\r\f\v")
        if NUMERIC.fullmatch(t):
            v = float(t)
            return (math.isfinite(v), v)
    return False, None


def _container_ok(node):
    return node is ABSENT or isinstance(node, dict)


def enforce_row(topic, payload):
    """(reason, shape, user_id, merchant_id, amount) for one landed row."""
    if payload is None:
        return "null_payload", None, None, None, None
    try:
        root = parse_strict(payload)
    except (ValueError, RecursionError):
        return "invalid_json", None, None, None, None
    if not isinstance(root, dict):
        return "not_object", None, None, None, None
    if topic == GRAPH_TOPIC or "payload" in root:
        shape = "graph"
        payload_node = _get(root, "payload")
        inner = root if payload_node is ABSENT else payload_node
        start, end, props = _get(inner, "start"), _get(inner, "end"), _get(inner, "properties")
        ok = _container_ok(payload_node) and all(map(_container_ok, (start, end, props)))
        user, merchant, amount = _get(start, "id"), _get(end, "id"), _get(props, "amount")
    elif topic == DOCUMENT_TOPIC or "tx_id" in root:
        shape = "document"
        u, m = _get(root, "user"), _get(root, "merchant")
        ok = _container_ok(u) and _container_ok(m)
        user = _get(u, "id")
        if user is ABSENT:
            user = _get(root, "user_id")
        merchant = _get(m, "name")
        if merchant is ABSENT:
            merchant = _get(root, "merchant_id")
        amount = _get(root, "amount")
    else:
        shape = "keyvalue"
        ok = True
        user, merchant, amount = _get(root, "user_id"), _get(root, "merchant_id"), _get(root, "amount")
    if not ok:
        return "bad_container", shape, None, None, None
    good, value = amount_of(amount)
    if not good:
        return "bad_amount", shape, None, None, None
    return None, shape, id_text(user), id_text(merchant), value


def landed_id(r) -> str:
    """The id of a landed row."""
    landed = r.landed_at.strftime("%Y-%m-%d %H:%M:%S.%f")
    payload = "None" if r.raw_payload is None else r.raw_payload
    text = f"{r.source_partition}:{r.source_offset}_{r.source_topic}_{payload}_{landed}"
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def position_of(r) -> tuple:
    return r.source_topic, r.source_partition, r.source_offset


def transactions(landed) -> dict:
    """position -> (landed_at, user, merchant, amount, event_ts) of the earliest accepted copy."""
    best = {}
    for r in landed:
        reason, _, user, merchant, amount = enforce_row(r.source_topic, r.raw_payload)
        if reason is None:
            copy = (r.landed_at, user, merchant, amount, r.event_ts)
            best[position_of(r)] = min(best.get(position_of(r), copy), copy)
    return best


def cents(x: float) -> decimal.Decimal:
    return decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def risks(vertices) -> dict:
    """Customer id -> risk score, None when missing or not a number."""
    found = {}
    for v in vertices:
        if v.label == "Customer":
            ok, value = amount_of((v.properties or {}).get("risk_score"))
            found[v.id] = value if ok else None
    return found
