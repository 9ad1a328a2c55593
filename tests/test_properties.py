"""Properties: encode then enforce returns the input; ids survive rewrites."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedforge.operators.enforce import accepted, enforce
from feedforge.operators.envelopes import encode_routed
from feedforge.operators.fingerprint import row_fingerprint
from feedforge.schemas import LANDING, TX_REQUEST
from feedforge.sources.tables import read_parquet, read_table

MODES = ["Graph (Neo4j)", "Document (MongoDB)", "Key-Value (Redis)", "graph", "", None]
ids = st.one_of(st.none(), st.text(min_size=0, max_size=12))
amounts = st.floats(allow_nan=False, allow_infinity=False, width=64).filter(
    lambda x: abs(x) < 1e300)
request = st.tuples(ids, st.text(min_size=1, max_size=8), st.text(min_size=1, max_size=8),
                    amounts, st.sampled_from(MODES))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(request, min_size=1, max_size=40))
def test_encode_then_enforce_returns_the_request(spark, reqs):
    rows = [(i, f"t{i}", u, m, name, a, mode, None) for i, (u, m, name, a, mode) in enumerate(reqs)]
    df = spark.createDataFrame(rows, TX_REQUEST)
    routed = encode_routed(df)
    landed = routed.select(
        F.col("topic").alias("source_topic"), F.col("value").alias("raw_payload"),
        F.current_timestamp().alias("landed_at"), F.lit(0).alias("source_partition"),
        F.col("request_id").alias("source_offset"), F.lit(None).cast("timestamp").alias("event_ts"))
    back = {r.source_offset: r for r in accepted(enforce(landed)).collect()}
    assert len(back) == len(rows)
    for i, (u, m, name, a, mode) in enumerate(reqs):
        r = back[i]
        assert r.user_id == ("None" if u is None else u)
        assert r.merchant_id == (name if mode == "Document (MongoDB)" else m)
        assert r.amount == a


def test_ids_survive_repartitioning_and_new_files(spark, sf_mid, scratch):
    landing = read_table(spark, sf_mid, "landed_messages")
    before = {(r.source_topic, r.source_partition, r.source_offset, r.raw_ref_id)
              for r in row_fingerprint(landing).collect()}
    landing.repartition(7, "raw_payload").write.parquet(f"{scratch}/a")
    landing.coalesce(1).write.parquet(f"{scratch}/b")
    for folder in ("a", "b"):
        again = row_fingerprint(read_parquet(spark, f"{scratch}/{folder}", LANDING))
        assert {(r.source_topic, r.source_partition, r.source_offset, r.raw_ref_id)
                for r in again.collect()} == before
