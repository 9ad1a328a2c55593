"""Message fields, risk distances, transaction contexts and restated days against plain Python over the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import pytest

from feedforge.operators.fields import payload_fields
from feedforge.operators.reviews import risk_distance, transaction_context
from feedforge.operators.transactions import real_users, transactions as transactions_in
from feedforge.operators.incremental import landing_projection
from feedforge.plans import graphs, landing, restatement, spend
from feedforge.schemas import EDGE, RISK_REVIEW, VERTEX
from feedforge.session import work_dir
from feedforge.sources.tables import read_table
from tests.brute_force import cents, parse_strict, position_of, transactions
from tests.helpers import T0, landing_rows

DEFAULTED = ("Unknown", "None")


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def case(request, spark):
    sf = request.getfixturevalue(request.param)
    return sf, read_table(spark, sf, "landed_messages").collect()


def paths_in(value, path="$"):
    if isinstance(value, dict):
        kind, below = "object", {p for k, v in value.items() for p in paths_in(v, f"{path}.{k}")}
    elif isinstance(value, list):
        kind, below = "array", {p for v in value for p in paths_in(v, path + "[]")}
    else:
        kind = ("null" if value is None else "boolean" if isinstance(value, bool)
                else "string" if isinstance(value, str) else "number")
        below = set()
    return below | {(path, kind)}


def fields_expected(landed):
    times = collections.defaultdict(list)
    for r in landed:
        try:
            value = parse_strict(r.raw_payload)
        except (TypeError, ValueError):
            continue
        for path, kind in paths_in(value):
            times[r.source_topic, path, kind].append(r.landed_at)
    return {(*key, len(t), min(t), max(t)) for key, t in times.items()}


def test_payload_fields(spark, case):
    sf, landed = case
    got = landing.payload_fields(spark, sf).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == fields_expected(landed)


def test_fields_at_any_depth(spark):
    # Payloads made up for the test.
    deep = "[" * 300 + "1" + "]" * 300
    texts = ['{"a.b":1,"a":{"b":2,"B":null}}', '{"a":1,"a":"last"}', '[1,"x",[true],{"":{}}]', deep, "null", "{", None,
             '{"a":1} x', '{" k\\n\\"é":1e999}', "12345678901234567890123456789012345678901234567890", "[]", '"NaN"']
    rows = landing_rows(spark, [("t", x) for x in texts] + [("T", "[]")])
    got = payload_fields(rows.union(rows)).collect()
    assert set(map(tuple, got)) == fields_expected(rows.union(rows).collect())
    assert {(r.path, r.rows) for r in got if r.path == "$.a.b"} == {("$.a.b", 2)}
    half = payload_fields(landing_rows(spark, [("t", '{"\\ud800":1}')])).filter("type = 'number'")
    assert [r.path for r in half.collect()] == ["$.?"]
    assert payload_fields(rows.limit(0)).count() == 0


def distances_expected(edges, vertices, reviews, least=0.8, most=50):
    latest = {}
    for r in reviews:
        key = (r.reviewed_at, r.review_id)
        latest[r.customer_id] = max(latest.get(r.customer_id, (key, None)), (key, r.risk_score), key=lambda x: x[0])
        if latest[r.customer_id][0] == key:
            latest[r.customer_id] = (key, r.risk_score)
    users = collections.defaultdict(set)
    for e in edges:
        users[e.type, e.dst].add(e.src)
    near = collections.defaultdict(set)
    for group in users.values():
        if len(group) <= most:
            for c in group:
                near[c] |= group
    found = {v.id: (None, None) for v in vertices if v.label == "Customer"} | {e.src: (None, None) for e in edges}
    now, steps = {c: c for c in found if (latest.get(c, (0, None))[1] or 0) >= least}, 0
    while now:
        found |= {c: (steps, n) for c, n in now.items()}
        later = collections.defaultdict(list)
        for c, n in now.items():
            for other in near[c]:
                if found[other][0] is None:
                    later[other].append(n)
        now, steps = {c: min(n) for c, n in later.items()}, steps + 1
    return {(c, *at) for c, at in found.items()}


def test_risk_distance(spark, case):
    sf, _ = case
    tables = [read_table(spark, sf, name).collect() for name in ("graph_edges", "graph_vertices", "risk_reviews")]
    got = graphs.risk_distance(spark, sf).collect()
    assert len(got) == len({r.customer_id for r in got}) and set(map(tuple, got)) == distances_expected(*tables)


def test_distance_along_a_chain(spark):
    # Customers c00 to c11 in a chain, risky at both ends; z is linked with nobody.
    names = [f"c{i:02}" for i in range(12)]
    edges = [(c, f"d{i + k}", "REGISTERED_DEVICE", None) for i, c in enumerate(names) for k in (0, 1)] * 2
    at = dt.datetime(2026, 1, 1)
    reviews = [(1, "c00", 0.8, at), (2, "c11", 0.1, at), (3, "c11", 0.9, at), (4, "c05", 0.9, at),
               (5, "c05", None, at), (6, "absent", 1.0, at), (7, "C03", 1.0, at)]
    args = (spark.createDataFrame(edges, EDGE), spark.createDataFrame([("z", "Customer", None)], VERTEX))
    got = risk_distance(*args, spark.createDataFrame(reviews, RISK_REVIEW)).collect()
    expected = {(c, min(i, 11 - i), "c00" if i < 6 else "c11") for i, c in enumerate(names)}
    assert set(map(tuple, got)) == expected | {("z", None, None)}
    nobody = risk_distance(*args, spark.createDataFrame([], RISK_REVIEW)).collect()
    assert {r.steps for r in nobody} == {None} and len(nobody) == 13


def context_expected(landed, reviews):
    by_user, scores = collections.defaultdict(list), collections.defaultdict(list)
    for position, (_, user, merchant, amount, ts) in transactions(landed).items():
        if ts is not None and user not in DEFAULTED:
            by_user[user].append((position, merchant, amount, ts))
    for r in reviews:
        scores[r.customer_id].append((r.reviewed_at, r.review_id, r.risk_score))
    out = set()
    for user, rows in by_user.items():
        for position, merchant, amount, ts in rows:
            earlier = [r for r in rows if r[3] < ts]
            known = [s for s in scores[user] if s[0] <= ts]
            out.add((*position, user, merchant, ts, amount, len(earlier),
                     sum((cents(r[2]) for r in earlier), decimal.Decimal(0)), max((r[3] for r in earlier), default=None),
                     sum(r[1] == merchant for r in earlier), max(known, key=lambda s: s[:2])[2] if known else None))
    return out


def test_transaction_context(spark, case):
    sf, landed = case
    expected = context_expected(landed, read_table(spark, sf, "risk_reviews").collect())
    got = spend.transaction_context(spark, sf).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_context_does_not_see_the_future(spark):
    # Transactions and reviews made up for the test: ties in time, a withdrawn score, hours without any.
    hour = dt.timedelta(hours=1)
    times = [T0, T0, T0 + hour / 4, T0 + 30 * hour, T0 + 31 * hour]
    rows = [("redis-tx-topic", f'{{"user_id":"u","merchant_id":"{m}","amount":1.005}}', T0, 0, i, t)
            for i, (t, m) in enumerate(zip(times, "ababa"))]
    reviews = spark.createDataFrame([(1, "u", 0.5, T0), (2, "u", 0.7, T0), (3, "u", None, T0 + 30 * hour),
                                     (4, "u ", 0.9, T0)], RISK_REVIEW)
    whole = landing_rows(spark, rows)
    got = set(map(tuple, transaction_context(real_users(transactions_in(whole)), reviews).collect()))
    assert got == context_expected(whole.collect(), reviews.collect())
    past = transaction_context(real_users(transactions_in(landing_rows(spark, rows[:3]))), reviews.limit(2)).collect()
    assert set(map(tuple, past)) <= got and len(past) == 3


def figures_of(landed):
    figures = collections.defaultdict(lambda: [0, decimal.Decimal(0)])
    for _, _, merchant, amount, ts in transactions(landed).values():
        if ts is not None:
            figure = figures[ts.date(), merchant]
            figure[0] += 1
            figure[1] += cents(amount)
    return figures


def test_daily_restatement(spark, case):
    sf, landed = case
    lake = restatement.published_lake(spark, sf)
    records = read_table(spark, sf, "feed_records")
    got = restatement.land_and_restate(spark, lake, records).collect()
    held = {position_of(r) for r in landed}
    new = [r for r in landing_projection(records).collect() if position_of(r) not in held]
    old, gained = figures_of(landed), figures_of(new)
    days = {day for day, _ in old}
    expected = {(*key, *old.get(key, (0, 0)), old.get(key, (0, 0))[0] + n, old.get(key, (0, 0))[1] + total,
                 key[0] in days) for key, (n, total) in gained.items()}
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    after = {(*key, *figure) for key, figure in figures_of([*landed, *new]).items()}
    assert set(map(tuple, restatement.read_figures(spark, lake).collect())) == after
    assert restatement.land_and_restate(spark, lake, records).count() == 0
    assert set(map(tuple, restatement.read_figures(spark, lake).collect())) == after


def test_a_stopped_landing_changes_no_figures(spark, monkeypatch):
    # Records made up for the test.
    lake = work_dir(spark, "stopped")
    record = (None, b'{"user_id":"u","merchant_id":"m","amount":2}', "redis-tx-topic", 0, 5, T0, 0)
    records = spark.createDataFrame([record, record], read_table(spark, lake, "feed_records").schema)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(restatement, "publish", stop)
        with pytest.raises(RuntimeError):
            restatement.land_and_restate(spark, lake, records)
    assert restatement.read_figures(spark, lake).count() == 0
    (row,) = restatement.land_and_restate(spark, lake, records).collect()
    assert tuple(row) == (T0.date(), "m", 0, 0, 1, 2, False)
