"""Readers and writers: declared schemas, missing paths, commit logs, bytes."""

from __future__ import annotations

import os

import pytest

from feedforge.operators.envelopes import clean_json_text
from feedforge.operators.incremental import landing_projection, union_sources
from feedforge.schemas import BROKER_RECORD, HISTORY, LANDING, MODEL_REPLY
from feedforge.sources.history import history_append, history_scan
from feedforge.sources.tables import landing_scan
from feedforge.streaming.common import run
from feedforge.streaming.land import start_landing
from tests.helpers import T0, landing_rows


def test_missing_landing_is_empty_with_the_declared_columns(spark, scratch):
    df = landing_scan(spark, f"{scratch}/nothing-here")
    assert df.count() == 0 and df.schema == LANDING


def test_unreadable_landing_raises(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/part-0.parquet", "wb") as f:
        f.write(b"this is not parquet")  # a corrupt file, made up for the test
    with pytest.raises(Exception):
        landing_scan(spark, f"{scratch}/landing").count()


def test_files_the_sink_did_not_commit_are_not_read(spark, scratch):
    records = spark.createDataFrame(
        [(None, b'{"user_id":"u"}', "redis-tx-topic", 0, i, T0, 0) for i in range(5)], BROKER_RECORD)
    records.write.parquet(f"{scratch}/src")
    run(lambda: start_landing(spark, f"{scratch}/src", f"{scratch}/landing", f"{scratch}/ck"))
    # An orphan file, as a writer that crashed before its commit would leave.
    landing_rows(spark, [("redis-tx-topic", "{}")]).coalesce(1).write.parquet(f"{scratch}/orphan")
    orphan = [n for n in os.listdir(f"{scratch}/orphan") if n.endswith(".parquet")][0]
    os.link(f"{scratch}/orphan/{orphan}", f"{scratch}/landing/orphan.parquet")
    assert landing_scan(spark, f"{scratch}/landing").count() == 5


def test_projection_decodes_bytes_and_keeps_text(spark):
    # Broker values made up for the test, one with an invalid UTF-8 byte.
    records = spark.createDataFrame([
        (None, b'{"a":"caf\xc3\xa9"}', "t", 0, 1, T0, 0),
        (None, b'{"a":"\xff"}', "t", 0, 2, T0, 0),
        (b"k", None, "t", 1, 3, T0, 0),
        (None, b'  padded  ', "t", 1, 4, T0, 0),
    ], BROKER_RECORD)
    out = {r.source_offset: r for r in landing_projection(records).collect()}
    assert out[1].raw_payload == '{"a":"caf\u00e9"}'
    assert out[2].raw_payload == '{"a":"\ufffd"}'
    assert out[3].raw_payload is None and out[3].source_partition == 1
    assert out[4].raw_payload == "  padded  "
    assert len({r.landed_at for r in out.values()}) == 1
    both = union_sources(landing_rows(spark, [("t", "{}")]), landing_projection(records))
    assert both.count() == 5 and both.schema.fieldNames() == LANDING.fieldNames()


def test_csv_history_has_one_header_and_keeps_awkward_ids(spark, scratch):
    # Ids with quotes, commas, line breaks and padding, made up for the test.
    rows = [("a,b", '"q"', "line\nbreak", 1.5, T0), ("  pad ", "é東", "", 2.0, T0)]
    path = f"{scratch}/history"
    assert history_scan(spark, path, "csv").count() == 0
    history_append(spark.createDataFrame(rows[:1], HISTORY), path, "csv")
    history_append(spark.createDataFrame(rows[1:], HISTORY), path, "csv")
    history_append(spark.createDataFrame([], HISTORY), path, "csv")
    back = sorted(history_scan(spark, path, "csv").collect(), key=lambda r: r.amount)
    assert [tuple(r)[:4] for r in back] == [("a,b", '"q"', "line\nbreak", 1.5), ("  pad ", "é東", None, 2.0)]
    text = "".join(open(os.path.join(path, n), encoding="utf-8").read()
                   for n in os.listdir(path) if n.endswith(".csv"))
    assert text.count("raw_ref_id,user_id") == 1


def test_fences_are_removed_only_when_anchored(spark):
    # Generated replies, made up for the test.
    cases = {
        1: ("```json\n{\"a\":1}\n```", '{"a":1}'),
        2: ("  ```\n{\"a\":1}```  \n", '{"a":1}'),
        3: ("Sure: ```json\n{\"a\":1}\n```", 'Sure: ```json\n{"a":1}'),
        4: ("```json {\"a\":1}```", 'json {"a":1}'),
        5: ("{\"a\":\"```\"}", '{"a":"```"}'),
    }
    replies = spark.createDataFrame([(k, "m", v[0], None) for k, v in cases.items()], MODEL_REPLY)
    got = {r.reply_id: r.clean_text for r in clean_json_text(replies).collect()}
    assert got == {k: v[1] for k, v in cases.items()}
