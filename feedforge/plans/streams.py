"""Streaming jobs run to completion over the stored tables.

Each job watches its input as a file stream, keeps its checkpoint and
output under a fresh work folder, processes everything available with an
``availableNow`` trigger, and returns the final output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedforge.schemas import LANDING
from feedforge.session import prepare_session, work_dir
from feedforge.sources.snapshots import read_current, replace_dataset
from feedforge.sources.tables import read_parquet, read_table, stream_path, table_path
from feedforge.sources.topics import topic_source
from feedforge.streaming import aggregates as AG
from feedforge.streaming.common import run
from feedforge.streaming.curate import curated_rows, start_curation
from feedforge.streaming.land import start_landing
from feedforge.streaming.screen import known_pairs, start_screening

VELOCITY_COLUMNS = "user_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, " \
                   "tx_count BIGINT, amount_total DECIMAL(38,2)"
MERCHANT_COLUMNS = "merchant_id STRING, tx_count BIGINT, total_amount DECIMAL(38,2)"
PAIR_COLUMNS = "user_id STRING, merchant_id STRING"
SCREENED_COLUMNS = "source_topic STRING, source_partition INT, source_offset BIGINT, event_ts TIMESTAMP, " \
                   "user_id STRING, merchant_id STRING, amount DOUBLE, risk_score DOUBLE, new_merchant BOOLEAN"


def _landing_source(spark: SparkSession, root: str) -> str:
    return stream_path(spark, table_path(root, "landed_messages"))


def _landing_stream(spark: SparkSession, root: str) -> DataFrame:
    return AG.landing_stream(spark, _landing_source(spark, root))


def land_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land the pending broker records; the landing folder read back."""
    prepare_session(spark)
    out = work_dir(spark, "land-stream")
    source = stream_path(spark, table_path(root, "feed_records"))
    run(lambda: start_landing(spark, source, f"{out}/landing", f"{out}/checkpoint"), spark)
    return read_parquet(spark, f"{out}/landing", LANDING)


def curate_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Curate the landing folder as a stream; the history rows it added."""
    prepare_session(spark)
    out = work_dir(spark, "curate-stream")
    base = read_table(spark, root, "structured_history")
    run(lambda: start_curation(spark, _landing_source(spark, root), base, f"{out}/rows",
                               f"{out}/checkpoint"), spark)
    return curated_rows(spark, f"{out}/rows")


def velocity_stream(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    out = work_dir(spark, "velocity-stream")
    landing = _landing_stream(spark, root)
    run(lambda: AG.start_velocity(landing, f"{out}/out", f"{out}/checkpoint"), spark)
    return AG.current_totals(spark, f"{out}/out", StructType.fromDDL(VELOCITY_COLUMNS))


def merchant_spend_stream(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    out = work_dir(spark, "merchant-stream")
    landing = _landing_stream(spark, root)
    run(lambda: AG.start_merchant_spend(landing, f"{out}/out", f"{out}/checkpoint"), spark)
    return AG.current_totals(spark, f"{out}/out", StructType.fromDDL(MERCHANT_COLUMNS))


def user_sessions_stream(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    out = work_dir(spark, "session-stream")
    landing = _landing_stream(spark, root)
    run(lambda: AG.start_user_sessions(landing, f"{out}/out", f"{out}/checkpoint"), spark)
    return AG.current_sessions(spark, f"{out}/out")


def transaction_screening_stream(spark: SparkSession, root: str) -> DataFrame:
    """Screen the pending records against the landed transactions and the identity graph."""
    prepare_session(spark)
    out = work_dir(spark, "screening-stream")
    pairs = f"{out}/known-pairs"
    replace_dataset(known_pairs(read_table(spark, root, "landed_messages")), pairs)
    known = read_current(spark, pairs, StructType.fromDDL(PAIR_COLUMNS))
    records = topic_source(spark, stream_path(spark, table_path(root, "feed_records")))
    run(lambda: start_screening(records, known, read_table(spark, root, "graph_vertices"), f"{out}/screened",
                                f"{out}/checkpoint"), spark)
    return read_parquet(spark, f"{out}/screened", StructType.fromDDL(SCREENED_COLUMNS))
