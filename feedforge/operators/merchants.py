"""One identity per merchant, whether a feed carries its id or its name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.operators.transactions import POSITION


def merchant_directory(requests: DataFrame) -> DataFrame:
    """What each merchant text stands for: (``merchant_id`` text, ``resolved_id``, ``matched_by``).

    A text that is a merchant's id means that merchant, even when it is also
    a name.  A name that several merchants share is ``ambiguous`` and resolves to none.
    """
    ids = requests.filter("merchant_id IS NOT NULL").select(
        F.col("merchant_id").alias("text"), F.lit(0).alias("rank"), F.col("merchant_id").alias("resolved_id"),
        F.lit("id").alias("matched_by"))
    one = F.min("merchant_id") == F.max("merchant_id")
    names = (requests.filter("merchant_id IS NOT NULL AND merchant_name IS NOT NULL").groupBy("merchant_name")
             .agg(F.when(one, F.min("merchant_id")).alias("resolved_id"),
                  F.when(one, "name").otherwise("ambiguous").alias("matched_by"))
             .select(F.col("merchant_name").alias("text"), F.lit(1).alias("rank"), "resolved_id", "matched_by"))
    best = F.min(F.struct("rank", "resolved_id", "matched_by")).alias("best")
    return ids.unionByName(names).groupBy(F.col("text").alias("merchant_id")).agg(best).select(
        "merchant_id", "best.resolved_id", "best.matched_by")


def resolve_merchants(tx: DataFrame, requests: DataFrame) -> DataFrame:
    """Every transaction with the merchant its text stands for; unknown texts match ``none``."""
    return tx.join(merchant_directory(requests), "merchant_id", "left").select(
        *POSITION, "merchant_id", "resolved_id", F.coalesce("matched_by", F.lit("none")).alias("matched_by"))
