"""Streaming jobs: restarts, replays and equality with the batch results."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedforge.operators import spend as S
from feedforge.operators.incremental import landing_projection
from feedforge.operators.transactions import real_users, transactions
from feedforge.plans import upkeep
from feedforge.schemas import HISTORY, LANDING
from feedforge.sources.tables import read_parquet, read_table, stream_path
from feedforge.sources.topics import topic_source
from feedforge.streaming import aggregates as AG
from feedforge.streaming import curate
from feedforge.streaming.common import batch_ids, bounded, read_batches, run, write_batch
from feedforge.streaming.curate import curated_rows, quarantined_rows, start_curation
from feedforge.streaming.land import start_landing
from feedforge.streaming.screen import known_pairs, start_screening
from feedforge.plans.stores import curate_into
from feedforge.plans.streams import MERCHANT_COLUMNS, SCREENED_COLUMNS, VELOCITY_COLUMNS
from tests import brute_force
from tests.compare import assert_same, rows_of_spark


def _split_landing(spark, sf, folder, parts=4):
    """Landing rows written as several files, so streams see several batches."""
    landing = read_table(spark, sf, "landed_messages")
    bucket = F.pmod(F.col("source_offset"), F.lit(parts))
    for i in range(parts):
        landing.filter(bucket == i).coalesce(1).write.parquet(f"{folder}/part-{i}")
    return [f"{folder}/part-{i}" for i in range(parts)]


def _stage(folder, parts, upto):
    """Expose the first ``upto`` parts to a stream by moving them into ``folder/in``."""
    os.makedirs(f"{folder}/in", exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet") and not os.path.exists(f"{folder}/in/{i}-{name}"):
                os.link(f"{p}/{name}", f"{folder}/in/{i}-{name}")


def test_land_stream_restart_lands_each_record_once(spark, sf_mid, scratch):
    feed = read_table(spark, sf_mid, "feed_records")
    feed.filter(F.col("offset") % 2 == 0).write.parquet(f"{scratch}/feed/a")
    feed.filter(F.col("offset") % 2 == 1).write.parquet(f"{scratch}/feed/b")
    os.makedirs(f"{scratch}/src")
    for part in ("a", "b"):
        for name in os.listdir(f"{scratch}/feed/{part}"):
            if name.endswith(".parquet"):
                os.link(f"{scratch}/feed/{part}/{name}", f"{scratch}/src/{part}-{name}")
        run(lambda: start_landing(spark, f"{scratch}/src", f"{scratch}/landing", f"{scratch}/ck"))
    # A rerun after everything was consumed lands nothing new.
    run(lambda: start_landing(spark, f"{scratch}/src", f"{scratch}/landing", f"{scratch}/ck"))
    landed = read_parquet(spark, f"{scratch}/landing", LANDING)
    positions = feed.select("topic", "partition", "offset").distinct().count()
    assert landed.count() == positions
    assert landed.select("source_topic", "source_partition", "source_offset").distinct().count() == positions
    expected = feed.dropDuplicates(["topic", "partition", "offset"]).select(
        F.col("topic").alias("source_topic"), F.col("value").cast("string").alias("raw_payload"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.col("timestamp").alias("event_ts"))
    assert_same(rows_of_spark(landed.drop("landed_at")), rows_of_spark(expected))


def test_curate_stream_equals_batch_and_survives_restarts(spark, sf_mid, scratch):
    parts = _split_landing(spark, sf_mid, f"{scratch}/parts")
    base = read_table(spark, sf_mid, "structured_history")
    for upto in (1, 3, 4, 4):
        _stage(scratch, parts, upto)
        run(lambda: start_curation(spark, f"{scratch}/in", base, f"{scratch}/out", f"{scratch}/ck"))
    streamed = curated_rows(spark, f"{scratch}/out")
    assert streamed.count() == streamed.select("raw_ref_id").distinct().count()
    batch = curate_into(spark, read_table(spark, sf_mid, "landed_messages"), base,
                        f"{scratch}/bh", f"{scratch}/bq").history_rows
    assert_same(rows_of_spark(streamed.drop("structured_at")), rows_of_spark(batch.drop("structured_at")))
    quarantine = quarantined_rows(spark, f"{scratch}/out")
    assert quarantine.count() == quarantine.select("raw_ref_id").distinct().count()


def test_curate_batch_second_run_adds_nothing(spark, sf_mid, scratch):
    landing = read_table(spark, sf_mid, "landed_messages")
    base = read_table(spark, sf_mid, "structured_history")
    first = curate_into(spark, landing, base, f"{scratch}/h", f"{scratch}/q")
    n = first.history_rows.count()
    assert n > 0
    second = curate_into(spark, landing, base, f"{scratch}/h", f"{scratch}/q")
    assert second.history_rows.count() == 0
    assert second.report.first().status == "nothing_new"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_aggregate_streams_equal_batch(spark, data_root, tables, scratch):
    folder = os.path.join(data_root, tables)
    landing = read_table(spark, folder, "landed_messages")
    # Later landed copies of a position arrive first, so that the streams must take them back.
    newest = F.row_number().over(Window.partitionBy("source_topic", "source_partition", "source_offset")
                                 .orderBy(F.col("landed_at").desc()))
    ranked = landing.withColumn("n", newest)
    parts = [f"{scratch}/parts/{i}" for i in range(4)]
    for i, part in enumerate(parts):
        here = F.col("n") == i + 1 if i < 3 else F.col("n") > 3
        ranked.filter(here).drop("n").coalesce(1).write.parquet(part)
    for upto in (1, 2, 4):
        _stage(scratch, parts, upto)
        stream = AG.landing_stream(spark, f"{scratch}/in")
        run(lambda: AG.start_merchant_spend(stream, f"{scratch}/m", f"{scratch}/mck"))
        stream = AG.landing_stream(spark, f"{scratch}/in")
        run(lambda: AG.start_velocity(stream, f"{scratch}/v", f"{scratch}/vck"))
        stream = AG.landing_stream(spark, f"{scratch}/in")
        run(lambda: AG.start_user_sessions(stream, f"{scratch}/s", f"{scratch}/sck"))
        AG.merge_changes(spark, f"{scratch}/m", StructType.fromDDL(MERCHANT_COLUMNS))  # merging changes no total
        AG.merge_changes(spark, f"{scratch}/s", StructType.fromDDL(AG.USER_TIMES))
    tx = transactions(landing)
    merchants = AG.current_totals(spark, f"{scratch}/m", StructType.fromDDL(MERCHANT_COLUMNS))
    assert_same(rows_of_spark(merchants), rows_of_spark(S.merchant_totals(tx)))

    velocity = AG.current_totals(spark, f"{scratch}/v", StructType.fromDDL(VELOCITY_COLUMNS))
    users = real_users(tx)
    w = F.window("event_ts", "10 minutes")
    expected = users.groupBy(w, "user_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(F.col("amount").try_cast("decimal(38,2)")).cast("decimal(38,2)").alias("amount_total"),
    ).select("user_id", F.col("window.start").alias("window_start"),
             F.col("window.end").alias("window_end"), "tx_count", "amount_total")
    assert_same(rows_of_spark(velocity), rows_of_spark(expected))

    sessions = AG.current_sessions(spark, f"{scratch}/s").collect()
    by_user = {}
    for r in users.select("user_id", "event_ts").collect():
        by_user.setdefault(r.user_id, []).append(r.event_ts)
    gap = dt.timedelta(minutes=30)
    expected = set()
    for user, times in by_user.items():
        times.sort()
        first = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                expected.add((user, first, prev + gap, n))
                first, n = t, 0
            prev = t
            n += 1
        expected.add((user, first, prev + gap, n))
    assert {(r.user_id, r.session_start, r.session_end, r.tx_count) for r in sessions} == expected
    assert sum(r.tx_count for r in sessions) == users.count()


def test_a_replayed_batch_counts_once(spark, scratch):
    rows = spark.createDataFrame([("a", "u", "m", 1.0, None)], HISTORY)
    write_batch(rows, f"{scratch}/out", 0)
    write_batch(rows.unionByName(rows), f"{scratch}/out", 1)
    write_batch(rows, f"{scratch}/out", 1)  # the replay of batch 1 after a failure
    got = read_batches(spark, f"{scratch}/out", HISTORY)
    assert sorted(r.batch_id for r in got.collect()) == [0, 1]


def test_merged_changes_keep_totals_and_bound_reads(spark, scratch):
    schema, out = StructType.fromDDL(MERCHANT_COLUMNS), f"{scratch}/out"

    def change(batch, *rows):
        write_batch(spark.createDataFrame([(m, n, Decimal(t)) for m, n, t in rows], schema), out, batch)

    def totals():
        return {r.merchant_id: (r.tx_count, r.total_amount) for r in AG.current_totals(spark, out, schema).collect()}

    assert AG.merge_changes(spark, out, schema) == -1 and totals() == {}
    change(0, ("a", 2, "3.00"), ("b", 1, "1.50"))
    assert AG.merge_changes(spark, out, schema) == -1  # a restart may still write batch 0 again
    change(0, ("a", 2, "3.00"), ("b", 1, "1.50"))
    change(1, ("a", 0, "-0.50"), ("b", -1, "-1.50"))
    before = totals()
    assert before == {"a": (2, Decimal("2.50"))}
    assert AG.merge_changes(spark, out, schema) == 0 and totals() == before
    change(1, ("a", 0, "-0.50"), ("b", -1, "-1.50"))  # replayed after the merge
    assert totals() == before
    change(2, ("b", 1, "9.00"))
    assert AG.merge_changes(spark, out, schema) == 1 == AG.merge_changes(spark, out, schema)
    assert totals() == before | {"b": (1, Decimal("9.00"))}
    read = AG.current_totals(spark, out, schema).inputFiles()
    assert read and not any("batch_id=0" in f or "batch_id=1" in f for f in read)


def test_new_rows_are_curated_without_reading_the_history(spark, sf_small, scratch, monkeypatch):
    """The history is read for rows that an earlier run may have curated, and for no others."""
    landing = read_table(spark, sf_small, "landed_messages")
    history = read_table(spark, sf_small, "structured_history")
    newest = history.agg(F.max("structured_at")).first()[0]
    asked, without = [], curate.without_ids

    def watched(rows, *stores):
        asked.append(len(stores))
        return without(rows, *stores)

    monkeypatch.setattr(curate, "without_ids", watched)
    for new in (False, True):
        landing.filter((F.col("landed_at") > newest) == new).write.mode("append").parquet(f"{scratch}/in")
        run(lambda: start_curation(spark, f"{scratch}/in", history, f"{scratch}/out", f"{scratch}/ck"))
    assert asked == [1, 0]
    batch = curate_into(spark, landing, history, f"{scratch}/bh", f"{scratch}/bq").history_rows
    assert_same(rows_of_spark(curated_rows(spark, f"{scratch}/out").drop("structured_at")),
                rows_of_spark(batch.drop("structured_at")))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_screening_resumes_and_equals_plain_python(spark, data_root, tables, scratch):
    folder = os.path.join(data_root, tables)
    records, vertices = read_table(spark, folder, "feed_records"), read_table(spark, folder, "graph_vertices")
    landed = read_table(spark, folder, "landed_messages")
    pairs = known_pairs(landed).checkpoint()
    for part in (0, 1, 1):  # the last part is delivered again
        records.filter(F.col("offset") % 2 == part).write.mode("append").parquet(f"{scratch}/feed")
        run(lambda: start_screening(topic_source(spark, f"{scratch}/feed"), pairs, vertices, f"{scratch}/out",
                                    f"{scratch}/ck"))
    bought = {(user, merchant) for _, user, merchant, _, _ in brute_force.transactions(landed.collect()).values()}
    risk = brute_force.risks(vertices.collect())
    expected = set()
    for r in records.collect():
        text = None if r.value is None else r.value.decode("utf-8", "replace")
        reason, _, user, merchant, amount = brute_force.enforce_row(r.topic, text)
        if reason is None and user not in ("Unknown", "None"):
            expected.add((r.topic, r.partition, r.offset, r.timestamp, user, merchant, amount, risk.get(user),
                          (user, merchant) not in bought))
    got = read_parquet(spark, f"{scratch}/out", StructType.fromDDL(SCREENED_COLUMNS)).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_upkeep_in_rounds_gives_the_totals_of_everything(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    landed = read_table(spark, folder, "landed_messages")
    pending = landing_projection(read_table(spark, folder, "feed_records")).join(
        landed, ["source_topic", "source_partition", "source_offset"], "left_anti")
    expected = S.merchant_totals(transactions(landed.unionByName(pending)))
    assert_same(rows_of_spark(upkeep.lake_upkeep(spark, folder)), rows_of_spark(expected))


def test_a_large_backlog_is_taken_in_bounded_parts(spark, sf_small, scratch, monkeypatch):
    """However much has landed, a micro-batch takes so many bytes of files; the results are the same."""
    landing = read_table(spark, sf_small, "landed_messages")
    landing.repartition(3).write.parquet(f"{scratch}/in")
    sizes = []

    def small(reader, size, max_files=None):
        sizes.append(size)
        return bounded(reader, 1000, max_files)

    monkeypatch.setattr(AG, "bounded", small)
    monkeypatch.setattr(curate, "bounded", small)
    stream = AG.landing_stream(spark, f"{scratch}/in")
    run(lambda: AG.start_velocity(stream, f"{scratch}/v", f"{scratch}/vck"))
    run(lambda: start_curation(spark, f"{scratch}/in", landing.sparkSession.createDataFrame([], HISTORY),
                               f"{scratch}/c", f"{scratch}/cck"))
    assert sizes == [128 << 20, 512 << 20]
    assert len(batch_ids(spark, f"{scratch}/v")) == len(batch_ids(spark, f"{scratch}/c")) == 3
    counted = AG.current_totals(spark, f"{scratch}/v", StructType.fromDDL(VELOCITY_COLUMNS))
    assert counted.agg(F.sum("tx_count")).first()[0] == real_users(transactions(landing)).count()
    handled = curated_rows(spark, f"{scratch}/c").count() + quarantined_rows(spark, f"{scratch}/c").count()
    assert handled == landing.distinct().count()


def test_many_changes_are_added_up_by_more_tasks(spark):
    rows = spark.range(1000).select((F.col("id") % 100).alias("key"))
    few = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert AG._spread(rows, ["key"], 500 // few).rdd.getNumPartitions() > few
    assert AG._spread(rows, ["key"]) is rows


def test_sessions_are_the_same_from_many_tasks(spark, scratch, monkeypatch):
    start = dt.datetime(2024, 1, 1)
    rows = [(user, start + dt.timedelta(minutes=m), 1, Decimal("1.50")) for user in "abc" for m in (0, 20, 50, 81)]
    write_batch(spark.createDataFrame(rows, AG.USER_TIMES), f"{scratch}/out", 0)
    spread = AG._spread
    monkeypatch.setattr(AG, "_spread", lambda rows, keys: spread(rows, keys, 1))
    got = sorted((r.user_id, r.tx_count, r.amount_total) for r in AG.current_sessions(spark, f"{scratch}/out").collect())
    assert got == [(user, n, n * Decimal("1.50")) for user in "abc" for n in (1, 3)]


def test_a_batch_stays_spread_when_it_is_read(spark, scratch):
    """However large a batch looks, picking its newest attempt moves none of its rows between tasks."""
    rows = spark.createDataFrame([(u, dt.datetime(2024, 1, 1), 1, Decimal("1.50")) for u in "abcd"], AG.USER_TIMES)
    write_batch(rows.repartition(4), f"{scratch}/out", 0)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read = read_batches(spark, f"{scratch}/out", StructType.fromDDL(AG.USER_TIMES))
        plan = read._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert read.count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_streams_keep_their_state_on_disk(spark, sf_small, scratch):
    stream = AG.landing_stream(spark, stream_path(spark, f"{sf_small}/landed_messages.parquet"))
    run(lambda: AG.start_user_sessions(stream, f"{scratch}/out", f"{scratch}/ck"))
    kept = {name.rsplit(".", 1)[-1] for _, _, names in os.walk(f"{scratch}/ck/state") for name in names}
    assert "changelog" in kept and "delta" not in kept
