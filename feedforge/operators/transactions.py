"""Transactions: accepted landed rows, one per broker position.

A message landed twice at the same position is one transaction; the
earliest landing wins.  Extraction runs before the de-duplication, so the
shuffle carries only the few extracted columns, never the raw payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.operators.enforce import accepted, enforce

POSITION = ["source_topic", "source_partition", "source_offset"]
DEFAULTED_IDS = ["Unknown", "None"]

TX_COLUMNS = POSITION + ["landed_at", "event_ts", "user_id", "merchant_id", "amount"]


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row of each key group under ``order`` (a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def transactions(landing: DataFrame) -> DataFrame:
    rows = accepted(enforce(landing)).select(*TX_COLUMNS)
    return first_per_key(
        rows, POSITION,
        [F.col("landed_at"), F.col("user_id"), F.col("merchant_id"), F.col("amount"),
         F.col("event_ts")],
    )


def real_users(tx: DataFrame) -> DataFrame:
    """Transactions with an event time and a user id that is not a default."""
    return tx.filter(F.col("event_ts").isNotNull() & ~F.col("user_id").isin(DEFAULTED_IDS))


def merchant_first_seen(tx: DataFrame) -> DataFrame:
    """First and last event time of every pair of a real user and a merchant.

    Event time decides, so a message that lands late can move the first time
    back.  The pairs of a busy user combine inside each task.
    """
    return real_users(tx).groupBy("user_id", "merchant_id").agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
