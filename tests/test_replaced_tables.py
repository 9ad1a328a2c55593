"""Tables that were replaced as a whole stay readable by the ordinary readers."""

from feedforge.operators.audit import history_dedup
from feedforge.plans import io, stores
from feedforge.sources.history import history_append, history_scan
from feedforge.sources.snapshots import replace_dataset
from feedforge.sources.tables import landing_scan, read_table
from feedforge.streaming.common import run
from feedforge.streaming.curate import curated_rows, quarantined_rows, start_curation
from feedforge.streaming.land import start_landing


def test_a_repaired_history_is_read_and_appended_to(spark, sf_small, scratch):
    landing = read_table(spark, sf_small, "landed_messages")
    history = f"{scratch}/history"
    nothing = history_scan(spark, f"{scratch}/none")
    history_append(read_table(spark, sf_small, "structured_history"), history)
    first = stores.curate_into(spark, landing, nothing, history, f"{scratch}/quarantine")
    assert first.history_rows.count() > 0
    repaired = history_dedup(history_scan(spark, history)).checkpoint()
    replace_dataset(repaired, history)
    assert history_scan(spark, history).exceptAll(repaired).isEmpty()
    assert history_scan(spark, history).count() == repaired.count()
    again = stores.curate_into(spark, landing, nothing, history, f"{scratch}/quarantine")
    assert again.history_rows.count() == 0


def test_a_compacted_landing_table_is_read(spark, sf_small, scratch):
    landing = read_table(spark, sf_small, "landed_messages")
    stores.compact(spark, landing, f"{scratch}/landing", rows_per_file=500)
    assert landing_scan(spark, f"{scratch}/landing").exceptAll(landing).isEmpty()
    assert landing_scan(spark, f"{scratch}/landing").count() == landing.count()


def test_a_replay_keeps_every_landed_row(spark, sf_small):
    assert io.topic_sink(spark, sf_small).count() == read_table(spark, sf_small, "landed_messages").count()


def test_an_appended_history_holds_each_id_once(spark, sf_small):
    rows = io.history_append(spark, sf_small)
    assert rows.count() == rows.select("raw_ref_id").distinct().count() > 0


def test_rows_landed_after_a_compaction_stay_visible(spark, sf_small, scratch):
    """A stream lands, the folder is compacted in place twice, and the stream goes on landing."""
    records = read_table(spark, sf_small, "feed_records").dropDuplicates(["topic", "partition", "offset"])
    parts = records.randomSplit([1.0, 1.0, 1.0], seed=5)
    landing, landed = f"{scratch}/landing", 0
    for part in parts:
        part.write.mode("append").parquet(f"{scratch}/feed")
        run(lambda: start_landing(spark, f"{scratch}/feed", landing, f"{scratch}/checkpoint"))
        landed += part.count()
        assert landing_scan(spark, landing).count() == landed
        before = landing_scan(spark, landing).checkpoint()
        compacted = stores.compact_in_place(spark, landing, rows_per_file=1000)
        assert compacted.count() == landed and compacted.exceptAll(before).isEmpty()
    positions = landing_scan(spark, landing).select("source_topic", "source_partition", "source_offset")
    assert positions.distinct().count() == landed == records.count()
    run(lambda: start_curation(spark, landing, history_scan(spark, f"{scratch}/none"), f"{scratch}/rows",
                               f"{scratch}/curated"))
    assert curated_rows(spark, f"{scratch}/rows").count() + quarantined_rows(spark, f"{scratch}/rows").count() == landed


def test_rows_landed_during_a_compaction_are_neither_lost_nor_doubled(spark, sf_small, scratch, monkeypatch):
    landing = read_table(spark, sf_small, "landed_messages")
    landing.write.parquet(f"{scratch}/landing")
    replace = stores.replace_dataset

    def landing_meanwhile(*args, **options):
        landing.limit(7).write.mode("append").parquet(f"{scratch}/landing")
        return replace(*args, **options)

    monkeypatch.setattr(stores, "replace_dataset", landing_meanwhile)
    assert stores.compact_in_place(spark, f"{scratch}/landing").count() == landing.count() + 7
