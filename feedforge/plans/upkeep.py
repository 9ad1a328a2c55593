"""Keeping the lake in shape while records go on landing.

The landing folder and the merchant totals are written by two streams.  After
each round both are compacted in place: many small landing files become a few
large ones, and the changes of the totals become one table.  Neither stops or
restarts a stream, and readers see every row once at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedforge.operators.spend import merchant_totals
from feedforge.operators.transactions import POSITION, transactions
from feedforge.plans.stores import compact, compact_in_place
from feedforge.plans.streams import MERCHANT_COLUMNS
from feedforge.schemas import BROKER_RECORD
from feedforge.session import prepare_session, work_dir
from feedforge.sources.tables import read_table
from feedforge.streaming import aggregates as AG
from feedforge.streaming.common import run
from feedforge.streaming.land import start_landing


def _totals_schema() -> StructType:
    return StructType.fromDDL(MERCHANT_COLUMNS)


def begin(spark: SparkSession, lake: str, landed: DataFrame) -> None:
    """Start a lake from rows that landed earlier: compacted, totalled, and their positions noted."""
    compact(spark, landed, f"{lake}/landing")
    landed.select(*POSITION).distinct().write.parquet(f"{lake}/held")
    merchant_totals(transactions(landed)).write.parquet(f"{lake}/totals-before")


def upkeep_round(spark: SparkSession, lake: str, feed: str) -> None:
    """Land what is new in the ``feed`` folder, bring the totals up to date, compact both."""
    held = spark.read.parquet(f"{lake}/held")
    run(lambda: start_landing(spark, feed, f"{lake}/landing", f"{lake}/landing-checkpoint", held=held))
    # The stream reads the files as they land; compacted ones are not news to it.
    landed = AG.landing_stream(spark, f"{lake}/landing")
    run(lambda: AG.start_merchant_spend(landed, f"{lake}/totals", f"{lake}/totals-checkpoint"))
    compact_in_place(spark, f"{lake}/landing")
    AG.merge_changes(spark, f"{lake}/totals", _totals_schema())


def stored_totals(spark: SparkSession, lake: str) -> DataFrame:
    """Transactions and exact total of every merchant over all that landed."""
    before = spark.read.schema(_totals_schema()).parquet(f"{lake}/totals-before")
    return before.unionByName(AG.current_totals(spark, f"{lake}/totals", _totals_schema())).groupBy("merchant_id").agg(
        F.sum("tx_count").alias("tx_count"), F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"))


def lake_upkeep(spark: SparkSession, root: str, rounds: int = 2) -> DataFrame:
    """Land the pending records in rounds, compacting in between; the merchant totals after the last."""
    prepare_session(spark)
    lake = work_dir(spark, "upkeep")
    begin(spark, lake, read_table(spark, root, "landed_messages"))
    records = read_table(spark, root, "feed_records").select(*BROKER_RECORD.fieldNames())
    for n in range(rounds):
        records.filter(F.pmod("offset", F.lit(rounds)) == n).write.mode("append").parquet(f"{lake}/feed")
        upkeep_round(spark, lake, f"{lake}/feed")
    return stored_totals(spark, lake)
