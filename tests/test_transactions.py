"""Transaction queries against brute-force Python over the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedforge.operators import spend as operators
from feedforge.plans import feeds, landing, spend
from feedforge.schemas import LANDING
from feedforge.sources.tables import read_table
from tests.brute_force import enforce_row

DEFAULTED = ("Unknown", "None")


def cents(x: float) -> decimal.Decimal:
    return decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def case(request, spark):
    sf = request.getfixturevalue(request.param)
    rows = read_table(spark, sf, "landed_messages").collect()
    enforced = [(r, enforce_row(r.source_topic, r.raw_payload)) for r in rows]
    best = {}
    for r, e in enforced:
        if e[0] is not None:
            continue
        key = (r.source_topic, r.source_partition, r.source_offset)
        cand = (r.landed_at, e[2], e[3], e[4], r.event_ts)
        if key not in best or cand < best[key]:
            best[key] = cand
    tx = [dict(topic=k[0], partition=k[1], offset=k[2], landed_at=v[0], user=v[1],
               merchant=v[2], amount=v[3], event_ts=v[4]) for k, v in best.items()]
    return sf, rows, enforced, tx


def test_merchant_totals(spark, case):
    sf, _, _, tx = case
    exp = collections.defaultdict(lambda: [0, decimal.Decimal(0)])
    for t in tx:
        exp[t["merchant"]][0] += 1
        exp[t["merchant"]][1] += cents(t["amount"])
    got = {r.merchant_id: [r.tx_count, r.total_amount] for r in spend.merchant_totals(spark, sf).collect()}
    assert got == {k: v for k, v in exp.items()}


def test_amount_anomalies(spark, case):
    sf, _, _, tx = case
    by_user = collections.defaultdict(list)
    for t in tx:
        if t["user"] not in DEFAULTED:
            by_user[t["user"]].append(t["amount"])
    fences = {}
    for u, a in by_user.items():
        q1, q3 = np.percentile(a, [25, 75])
        fences[u] = q3 + 1.5 * (q3 - q1)
    exp = set()
    for t in tx:
        high = t["user"] in fences and t["amount"] > fences[t["user"]]
        nonpos = t["amount"] <= 0
        dflt = t["user"] in DEFAULTED or t["merchant"] in DEFAULTED
        if high or nonpos or dflt:
            exp.add((t["topic"], t["partition"], t["offset"], high, nonpos, dflt))
    got = {(r.source_topic, r.source_partition, r.source_offset, r.high_amount, r.nonpositive,
            r.defaulted_id) for r in spend.amount_anomalies(spark, sf).collect()}
    assert got == exp


def _real(tx):
    return [t for t in tx if t["event_ts"] is not None and t["user"] not in DEFAULTED]


def test_user_velocity(spark, case):
    sf, _, _, tx = case
    by_user = collections.defaultdict(list)
    for t in _real(tx):
        by_user[t["user"]].append(t)
    exp = {}
    hour = dt.timedelta(hours=1)
    for items in by_user.values():
        for t in items:
            near = [o for o in items if t["event_ts"] - hour <= o["event_ts"] <= t["event_ts"]]
            exp[(t["topic"], t["partition"], t["offset"])] = (
                len(near), sum((cents(o["amount"]) for o in near), decimal.Decimal(0)), len(near) >= 3)
    got = {(r.source_topic, r.source_partition, r.source_offset): (r.tx_count_1h, r.amount_1h, r.velocity_flag)
           for r in spend.user_velocity(spark, sf).collect()}
    assert got == exp


def test_merchant_velocity(spark, case):
    sf, _, _, tx = case
    by_merchant = collections.defaultdict(list)
    for t in tx:
        if t["event_ts"] is not None and t["merchant"] not in DEFAULTED:
            by_merchant[t["merchant"]].append(t)
    hour = dt.timedelta(hours=1)
    exp = {}
    for items in by_merchant.values():
        items.sort(key=lambda t: t["event_ts"])
        for t in items:
            near = [o for o in items if t["event_ts"] - hour <= o["event_ts"] <= t["event_ts"]]
            exp[(t["topic"], t["partition"], t["offset"])] = (
                len(near), sum((cents(o["amount"]) for o in near), decimal.Decimal(0)), len(near) >= 20)
    got = {(r.source_topic, r.source_partition, r.source_offset): (r.tx_count_1h, r.amount_1h, r.burst)
           for r in spend.merchant_velocity(spark, sf).collect()}
    assert got == exp


def test_user_daily_spend_and_top_merchants(spark, case):
    sf, _, _, tx = case
    daily = collections.defaultdict(list)
    for t in _real(tx):
        daily[(t["user"], t["event_ts"].astimezone(dt.timezone.utc).date())].append(t)
    exp = {k: (len(v), sum((cents(t["amount"]) for t in v), decimal.Decimal(0)),
               max(t["amount"] for t in v), len({t["merchant"] for t in v})) for k, v in daily.items()}
    got = {(r.user_id, r.day): (r.tx_count, r.total_amount, r.max_amount, r.merchants)
           for r in spend.user_daily_spend(spark, sf).collect()}
    assert got == exp

    per_day = collections.defaultdict(lambda: collections.defaultdict(lambda: [decimal.Decimal(0), 0]))
    for t in tx:
        if t["event_ts"] is None or t["merchant"] in DEFAULTED:
            continue
        d = per_day[t["event_ts"].astimezone(dt.timezone.utc).date()][t["merchant"]]
        d[0] += cents(t["amount"])
        d[1] += 1
    exp_top = {}
    for day, merchants in per_day.items():
        ranked = sorted(merchants.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
        for i, (m, (total, n)) in enumerate(ranked, 1):
            exp_top[(day, i)] = (m, total, n)
    got_top = {(r.day, r.rank): (r.merchant_id, r.total_amount, r.tx_count)
               for r in spend.top_merchants_daily(spark, sf).collect()}
    assert got_top == exp_top


def test_approximate_aggregates(spark, case):
    sf, _, _, tx = case
    users = collections.defaultdict(set)
    amounts = collections.defaultdict(list)
    counts = collections.Counter()
    for t in tx:
        if t["user"] not in DEFAULTED:
            users[t["merchant"]].add(t["user"])
        amounts[t["merchant"]].append(t["amount"])
        counts[t["user"]] += 1
    estimates = spend.distinct_users_per_merchant_approx(spark, sf).collect()
    assert {r.merchant_id for r in estimates} == set(amounts)
    for r in estimates:
        exact = len(users[r.merchant_id])
        assert r.users_est == exact if exact < 100 else abs(r.users_est - exact) <= 0.05 * exact
    for r in spend.amount_quantiles_approx(spark, sf).collect():
        values = sorted(amounts[r.merchant_id])
        n = len(values)
        assert r.tx_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)
    n = len(tx)
    got = {r.user_id: r.count_est for r in spend.heavy_users_approx(spark, sf).collect()}
    for u, c in counts.items():
        if c >= 0.01 * n:
            assert u in got
        if c < 0.009 * n:
            assert u not in got
    for u, c in got.items():
        assert abs(c - counts[u]) <= 0.001 * n


def test_reconciliation_laws(spark, case):
    sf, rows, enforced, _ = case
    per_topic = collections.defaultdict(lambda: [0, set(), 0, 0, 0])
    for r, e in enforced:
        p = per_topic[r.source_topic]
        p[0] += 1
        p[1].add((r.source_partition, r.source_offset))
        p[2] += e[0] is None
        p[3] += e[0] is not None
        p[4] += r.raw_payload is None
    got = {r.source_topic: (r.landed, r.positions, r.accepted, r.rejected, r.null_payloads)
           for r in feeds.feed_reconciliation(spark, sf).collect()}
    assert got == {k: (v[0], len(v[1]), v[2], v[3], v[4]) for k, v in per_topic.items()}

    cats = collections.Counter((r.source_topic, e[0]) for r, e in enforced if e[0] is not None)
    got_cats = {(r.source_topic, r.category): r.rows for r in feeds.quarantine_reasons(spark, sf).collect()}
    assert got_cats == dict(cats)

    accepted = landing.enforce_schema(spark, sf).count()
    rejected = landing.reject_corrupt(spark, sf).count()
    assert accepted + rejected == len(rows)
    assert accepted == sum(1 for _, e in enforced if e[0] is None)


def test_topic_hourly_volume(spark, case):
    sf, _, enforced, _ = case
    exp = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r, e in enforced:
        hour = r.landed_at.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0)
        v = exp[(r.source_topic, hour)]
        v[0] += 1
        v[1] += e[0] is None
        v[2] += e[0] is not None
        v[3] += r.event_ts is not None and (r.landed_at - r.event_ts).total_seconds() > 3600
    got = {(r.source_topic, r.hour.astimezone(dt.timezone.utc)): [r.rows, r.accepted, r.rejected, r.late]
           for r in feeds.topic_hourly_volume(spark, sf).collect()}
    assert got == dict(exp)


def test_landing_schema_is_declared(spark, sf_mid):
    assert landing.landing_scan(spark, sf_mid).schema == LANDING


def test_a_busy_hour_costs_one_step_a_row(spark):
    """Two transactions a tick for two hours: running sums, where each row once added up its whole hour."""
    start, tick = 1_700_000_000_000_000, 100_000
    rows = spark.range(144_000).select(
        F.lit("t").alias("source_topic"), F.lit(0).alias("source_partition"), F.col("id").alias("source_offset"),
        F.lit("m").alias("merchant_id"), F.lit("u").alias("user_id"), F.lit(0.01).alias("amount"),
        F.timestamp_micros(start + F.floor(F.col("id") / 2) * tick).alias("event_ts"))
    for counted in (operators.merchant_velocity(rows), operators.user_velocity(rows)):
        plan = counted._jdf.queryExecution().optimizedPlan().toString()
        assert "unboundedpreceding" in plan and "-3600000000" not in plan
        hour = F.least(F.floor(F.col("source_offset") / 2) + 1, F.lit(36_001)) * 2  # both ends of the hour count
        assert counted.filter((F.col("tx_count_1h") != hour) | (F.col("amount_1h") * 100 != hour)).isEmpty()
        assert counted.count() == 144_000


def test_the_trailing_hour_reaches_back_across_groups(spark):
    """Every half hour for two days: three in the hour, both ends counted; no pass over a whole group for its total."""
    start = 1_700_006_400_000_000  # midnight
    rows = spark.range(96).select(
        F.lit("t").alias("source_topic"), F.lit(0).alias("source_partition"), F.col("id").alias("source_offset"),
        F.lit("u").alias("user_id"), F.lit(0.01).alias("amount"),
        F.timestamp_micros(start + F.col("id") * 1_800_000_000).alias("event_ts"))
    counted = operators.user_velocity(rows)
    assert "unboundedfollowing" not in counted._jdf.queryExecution().optimizedPlan().toString()
    got = {r.source_offset: (r.tx_count_1h, r.amount_1h * 100) for r in counted.collect()}
    assert got == {n: (min(n + 1, 3),) * 2 for n in range(96)}
