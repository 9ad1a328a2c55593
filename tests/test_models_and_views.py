"""Envelopes, sessions, orders and the identity graph: round trips and brute force."""

from __future__ import annotations

import collections
import json

from pyspark.sql import functions as F

from feedforge.operators import envelopes as EN
from feedforge.operators import identity as ID
from feedforge.operators import orders as O
from feedforge.operators import sessions as SE
from feedforge.plans import graphs, producers, stores
from feedforge.schemas import MODEL_REPLY, SESSION_ENTRY, TX_REQUEST
from feedforge.sources.tables import read_table
from tests.compare import assert_same, rows_of_spark


def test_encoders_write_exact_envelopes(spark):
    req = spark.createDataFrame(
        [(1, "t1", "CUST_1", "M1", " Café 東 ", 12.5, "Graph (Neo4j)", None),
         (2, "t2", None, "M2", "N", 1e-5, "Document (MongoDB)", None),
         (3, "t3", "u", "M3", "N", None, "graph (neo4j)", None)], TX_REQUEST)
    g = {r.request_id: json.loads(r.value) for r in EN.encode_graph(req).collect()}
    assert g[1] == {"payload": {"start": {"id": "CUST_1"}, "end": {"id": "M1"}, "properties": {"amount": 12.5}}}
    d = {r.request_id: json.loads(r.value) for r in EN.encode_document(req).collect()}
    assert d[2] == {"tx_id": "t2", "user": {"id": None, "country": "US"}, "merchant": {"name": "N"}, "amount": 1e-5}
    assert d[1]["merchant"]["name"] == " Café 東 "
    k = {r.request_id: json.loads(r.value) for r in EN.encode_keyvalue(req).collect()}
    assert k[3] == {"user_id": "u", "merchant_id": "M3", "amount": None, "velocity_flag": "false"}
    routes = {r.request_id: (r.shape, r.topic) for r in EN.route_by_mode(req).collect()}
    assert routes == {1: ("graph", "neo4j-tx-topic"), 2: ("document", "mongo-tx-topic"),
                      3: ("keyvalue", "redis-tx-topic")}
    published = {r.request_id for r in EN.encode_routed(req).collect()}
    assert published == {1, 2}


def test_publish_and_roundtrip_on_tables(spark, sf_mid):
    rt = producers.envelope_roundtrip(spark, sf_mid)
    assert rt.filter(~F.col("same")).count() == 0
    requests = read_table(spark, sf_mid, "tx_requests")
    assert rt.count() == requests.filter(F.col("amount").isNotNull()).count()
    pub = producers.publish_transactions(spark, sf_mid)
    expected = EN.encode_routed(requests)
    got = {r.request_id: (r.topic, json.loads(r.value)) for r in pub.collect()}
    assert got == {r.request_id: (r.topic, json.loads(r.value)) for r in expected.collect()}


def test_reply_cleaning_and_validation(spark):
    # Generated replies, made up for the test.
    texts = [
        (1, "Graph (Neo4j)", '```json\n{"payload":{"start":{"id":"u"},"end":{"id":"m"},"properties":{"amount":"2.5"}}}\n```'),
        (2, "Graph (Neo4j)", '{"start":{"id":"u"},"end":{"id":"m"},"properties":{"amount":1}}'),
        (3, "Document (MongoDB)", '  ```\n{"tx_id":"t","user":{"id":7},"merchant":{"name":"m"},"amount":3}```  '),
        (4, "Key-Value (Redis)", 'Here it is: {"user_id":"u","merchant_id":"m","amount":1}'),
        (5, "Key-Value (Redis)", '{"user_id":null,"merchant_id":"m","amount":"$4"}'),
        (6, "Key-Value (Redis)", '{"user_id":"u","merchant_id":"m","amount":'),
    ]
    replies = spark.createDataFrame([(i, m, t, None) for i, m, t in texts], MODEL_REPLY)
    clean = {r.reply_id: r.clean_text for r in EN.clean_json_text(replies).collect()}
    assert clean[3] == '{"tx_id":"t","user":{"id":7},"merchant":{"name":"m"},"amount":3}'
    assert clean[4].startswith("Here it is:")
    v = {r.reply_id: r for r in EN.validate_envelope(replies).collect()}
    assert (v[1].status, v[1].user, v[1].amount, v[1].missing) == ("success", "u", 2.5, [])
    assert v[2].status == "error" and v[2].missing == ["payload.start.id", "payload.end.id",
                                                       "payload.properties.amount"]
    assert (v[3].status, v[3].user) == ("success", "7")
    assert v[4].status == "error" and v[4].missing is None
    assert v[5].status == "error" and v[5].missing == []
    assert v[6].missing is None
    pub = {r.reply_id: r for r in EN.publishable_replies(replies).collect()}
    assert json.loads(pub[3].value) == {"tx_id": "t", "user": {"id": 7, "country": "US"},
                                        "merchant": {"name": "m"}, "amount": 3.0}
    assert pub[1].topic == "neo4j-tx-topic"
    assert texts[3][2] in pub[4].error and pub[4].topic is None


def test_session_records_decode_the_cart_twice(spark):
    # Session entries, made up for the test.
    entries = spark.createDataFrame([
        ("session:active:C1", json.dumps({"customer_id": "C1", "ip_address": "10.0.0.1", "device_id": "D1",
                                          "current_page": "/x", "items_in_cart": json.dumps(["S1", "S1", "S2"])})),
        ("session:active:C2", json.dumps({"customer_id": "C2", "ip_address": 5, "items_in_cart": "[1, 2]"})),
        ("session:active:C3", json.dumps({"customer_id": "C3", "items_in_cart": "[]"})),
        ("session:active:C4", json.dumps({"customer_id": "C4", "items_in_cart": "not json"})),
        ("other:C5", '{"customer_id": "C5", "items_in_cart": "[\\"S9\\"]"'),
    ], SESSION_ENTRY)
    rec = {r.key: r for r in SE.session_records(entries).collect()}
    assert rec["session:active:C1"].cart == ["S1", "S1", "S2"]
    assert rec["session:active:C1"].customer_key == "C1"
    assert rec["session:active:C2"].ip_address is None and rec["session:active:C2"].cart is None
    assert rec["session:active:C3"].cart == []
    assert rec["session:active:C4"].cart is None
    assert rec["other:C5"].customer_key is None and rec["other:C5"].value_ok is False
    items = {r.sku: (r.sessions, r.units) for r in SE.cart_items(SE.session_records(entries)).collect()}
    assert items == {"S1": (1, 2), "S2": (1, 1)}
    edges = {tuple(r) for r in SE.identity_edges(SE.session_records(entries)).collect()}
    assert edges == {("C1", "10.0.0.1", "ACCESSED_FROM"), ("C1", "D1", "REGISTERED_DEVICE")}


def test_order_nesting_inverts_flattening(spark, sf_mid):
    orders = read_table(spark, sf_mid, "order_docs")
    nested = O.order_nesting(O.order_documents(orders))
    expected = orders.select(
        "order_id", "customer_id", "transaction",
        F.coalesce("line_items", F.array().cast("array<struct<sku:string,quantity:bigint,price:double>>"))
        .alias("line_items"), "metadata")
    fill = F.transform("line_items", lambda x: F.coalesce(x, F.struct(
        F.lit(None).cast("string").alias("sku"), F.lit(None).cast("bigint").alias("quantity"),
        F.lit(None).cast("double").alias("price"))))
    assert_same(rows_of_spark(nested), rows_of_spark(expected.withColumn("line_items", fill)))


def test_identity_clusters_match_union_find(spark, sf_mid):
    edges = read_table(spark, sf_mid, "graph_edges").collect()
    vertices = read_table(spark, sf_mid, "graph_vertices").collect()
    links = {(e.src, e.dst, e.type) for e in edges}
    users = collections.defaultdict(set)
    for s, d, t in links:
        users[(d, t)].add(s)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v in vertices:
        if v.label == "Customer":
            find(v.id)
    for e in edges:
        find(e.src)
    for members in users.values():
        if len(members) <= 50:
            first, *rest = sorted(members)
            for m in rest:
                a, b = find(first), find(m)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    expected = {m: (min(g), len(g)) for g in groups.values() for m in g}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in graphs.identity_clusters(spark, sf_mid).collect()}
    assert got == expected
    risk = graphs.cluster_risk(spark, sf_mid).collect()
    assert all(r.customers >= 2 and r.scored <= r.customers for r in risk)


def test_history_csv_round_trip(spark, sf_mid):
    back = stores.history_csv_export(spark, sf_mid)
    history = read_table(spark, sf_mid, "structured_history")
    expected = history.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in
                                ("raw_ref_id", "user_id", "merchant_id") else F.col(c)
                                for c in history.columns])
    assert_same(rows_of_spark(back), rows_of_spark(expected))


def test_snapshot_and_compaction_keep_every_row(spark, sf_mid):
    orders = read_table(spark, sf_mid, "order_docs")
    assert_same(rows_of_spark(stores.snapshot_replace(spark, sf_mid)), rows_of_spark(orders))
    landing = read_table(spark, sf_mid, "landed_messages")
    compacted = stores.landing_compaction(spark, sf_mid, rows_per_file=5000)
    assert_same(rows_of_spark(compacted), rows_of_spark(landing))
    assert len(compacted.inputFiles()) == 3


def test_shared_links_on_the_seed_case(spark):
    edges = spark.createDataFrame([
        ("C1", "IP1", "ACCESSED_FROM", None), ("C2", "IP1", "ACCESSED_FROM", None),
        ("C1", "D1", "REGISTERED_DEVICE", None)], "src string, dst string, type string, ts timestamp")
    vertices = spark.createDataFrame([
        ("C1", "Customer", {"name": "A", "risk_score": "0.1"}),
        ("C2", "Customer", {"name": "B", "risk_score": "0.85"}),
        ("IP1", "IPAddress", {}), ("D1", "Device", {})], "id string, label string, properties map<string,string>")
    rows = ID.shared_identifier_links(edges, vertices).collect()
    assert [tuple(r) for r in rows] == [("C1", "C2", 1, 0, 0.1, 0.85)]


def test_clusters_close_a_long_chain(spark):
    # A chain C000 - C001 - ... - C199 through devices shared by neighbours.
    edges = [("C%03d" % i, "D%03d" % i, "REGISTERED_DEVICE", None) for i in range(200)]
    edges += [("C%03d" % (i + 1), "D%03d" % i, "REGISTERED_DEVICE", None) for i in range(199)]
    e = spark.createDataFrame(edges, "src string, dst string, type string, ts timestamp")
    v = spark.createDataFrame([("C999", "Customer", {})], "id string, label string, properties map<string,string>")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in ID.identity_clusters(e, v).collect()}
    assert got["C999"] == ("C999", 1)
    assert {got["C%03d" % i] for i in range(200)} == {("C000", 200)}
