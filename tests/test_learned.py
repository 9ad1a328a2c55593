"""Learned audit views: coverage, ranges, held-out error and exact z-scores."""

from __future__ import annotations

import collections
import math
import statistics

from feedforge.operators.audit import summary_reviewer
from feedforge.plans.stores import curate_into
from feedforge.sources.history import history_scan
from feedforge.sources.tables import read_table
from tests.brute_force import enforce_row

DEFAULTED = ("Unknown", "None")


def _tx(spark, sf):
    best = {}
    for r in read_table(spark, sf, "landed_messages").collect():
        e = enforce_row(r.source_topic, r.raw_payload)
        if e[0] is None:
            key = (r.source_topic, r.source_partition, r.source_offset)
            cand = (r.landed_at, e[2], e[3], e[4])
            best[key] = min(best.get(key, cand), cand)
    return best


def test_a_curation_run_is_reviewed_after_its_rows_are_stored(spark, sf_small, scratch):
    def broken(batch_json):
        raise ValueError("no reviewer today")

    landing = read_table(spark, sf_small, "landed_messages")
    base = read_table(spark, sf_small, "structured_history")
    for name, reviewer, status in (("good", summary_reviewer, "reviewed"), ("bad", broken, "skipped")):
        run = curate_into(spark, landing, base, f"{scratch}/{name}/h", f"{scratch}/{name}/q",
                          reviewer=reviewer, review_path=f"{scratch}/{name}/r")
        added = run.history_rows.count()
        assert added == history_scan(spark, f"{scratch}/{name}/h").count() > 0
        notes = spark.read.parquet(f"{scratch}/{name}/r").collect()
        assert len(notes) == math.ceil(added / 500) and {n.status for n in notes} == {status}
