"""Published daily merchant figures, and their restatement when late messages land.

The figures lie in a lake (see :mod:`feedforge.sources.lake`), each day in a
folder of its own, listed as the table ``figures <day>``.  A landing rewrites
the days that gain transactions and leaves all others alone.  Its landed rows and
its days are published in one step, so a reader sees a day's old or new
figures, and a landing that stops earlier changed nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.money import CENTS, sum_cents
from feedforge.operators.transactions import transactions
from feedforge.plans.cycle import not_landed_yet
from feedforge.schemas import LANDING
from feedforge.session import prepare_session, staged, work_dir
from feedforge.sources.lake import lake_folders, publish, read_folders, write_folder
from feedforge.sources.snapshots import folder_names, new_folder
from feedforge.sources.tables import read_table, table_path

FIGURES = f"day DATE, merchant_id STRING, tx_count BIGINT, total_amount {CENTS}"
TABLE = "figures "


def daily_figures(tx: DataFrame) -> DataFrame:
    """Transactions and exact total per UTC day and merchant."""
    return tx.filter("event_ts IS NOT NULL").groupBy(F.to_date("event_ts").alias("day"), "merchant_id").agg(
        F.count(F.lit(1)).alias("tx_count"), sum_cents(F.col("amount")).alias("total_amount"))


def write_days(figures: DataFrame, lake: str) -> dict[str, list[str]]:
    """Write each day's figures to a new folder, not yet published; returns them as tables of the lake."""
    path = new_folder(f"{lake}/figures")
    figures.withColumn("of", F.col("day")).hint("rebalance", "of").write.partitionBy("of").parquet(path)
    days = [name for name in folder_names(figures.sparkSession, path) if name.startswith("of=")]
    return {TABLE + name.removeprefix("of="): [f"{path}/{name}"] for name in days}


def read_figures(spark: SparkSession, lake: str, days: list[dt.date] | None = None) -> DataFrame:
    """The published figures of the given days, or of all."""
    wanted = None if days is None else {f"{TABLE}{day}" for day in days}
    paths = [folder for name, folders in lake_folders(spark, lake).items() for folder in folders
             if name.startswith(TABLE) and (wanted is None or name in wanted)]
    return spark.read.schema(FIGURES).parquet(*paths) if paths else spark.createDataFrame([], FIGURES)


def land_and_restate(spark: SparkSession, lake: str, records: DataFrame) -> DataFrame:
    """Land the records that landing lacks, and restate the days they change.

    Returns the days and merchants that gain transactions, with their figures
    before and after; ``restated`` tells that the day had figures before.
    """
    held = lake_folders(spark, lake).get("landing", [])
    landed = write_folder(not_landed_yet(records, read_folders(spark, held, LANDING)), lake, "landing")
    gained = staged(daily_figures(transactions(read_folders(spark, [landed], LANDING))))
    days = [row.day for row in gained.select("day").distinct().toLocalIterator()]
    old = read_figures(spark, lake, days)
    zero = F.lit(0).cast(CENTS)
    both = staged(
        old.select("day", "merchant_id", F.col("tx_count").alias("old_count"), F.col("total_amount").alias("old_total"))
        .join(gained, ["day", "merchant_id"], "full")
        .select("day", "merchant_id", F.coalesce("old_count", F.lit(0)).cast("bigint").alias("old_count"),
                F.coalesce("old_total", zero).alias("old_total"),
                F.coalesce("tx_count", F.lit(0)).cast("bigint").alias("gained"),
                F.coalesce("total_amount", zero).alias("gained_total"))
        .select("*", (F.col("old_count") + F.col("gained")).alias("new_count"),
                (F.col("old_total") + F.col("gained_total")).cast(CENTS).alias("new_total")))
    restated = write_days(both.select("day", "merchant_id", F.col("new_count").alias("tx_count"),
                                      F.col("new_total").alias("total_amount")), lake)
    publish(spark, lake, {"landing": [*held, landed], **restated})
    known = both.filter("old_count > 0").select("day").distinct().withColumn("known", F.lit(True))
    return both.filter("gained > 0").join(known, "day", "left").select(
        "day", "merchant_id", "old_count", "old_total", "new_count", "new_total",
        F.coalesce("known", F.lit(False)).alias("restated"))


def published_lake(spark: SparkSession, root: str) -> str:
    """A new lake whose landing is the stored table, read where it lies, with its daily figures published."""
    lake = work_dir(spark, "figures")
    days = write_days(daily_figures(transactions(read_table(spark, root, "landed_messages"))), lake)
    publish(spark, lake, {"landing": [table_path(root, "landed_messages")], **days})
    return lake


def daily_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Land the pending records and report the daily figures they change."""
    prepare_session(spark)
    return land_and_restate(spark, published_lake(spark, root), read_table(spark, root, "feed_records"))
