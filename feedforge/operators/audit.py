"""Review of curated history: bounded batches, the latest rows, repairs,
and the hand-off of each batch to a reviewer."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from feedforge.functions.timefmt import seconds_text
from feedforge.operators.ordering import number_within
from feedforge.schemas import HISTORY_COLUMNS
from feedforge.session import ship_package

CHUNK_ROWS = 500


def history_order() -> list:
    """Id (nulls first), user, merchant, amount, all ascending."""
    return [F.col("raw_ref_id").asc_nulls_first(), F.col("user_id").asc_nulls_first(),
            F.col("merchant_id").asc_nulls_first(), F.col("amount").asc_nulls_first()]


def audit_batches(history: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each run's rows (rows sharing ``structured_at``) cut into JSON arrays
    of at most ``chunk_rows`` consecutive rows in id order.

    Row numbers come from :func:`number_within`, so a run holding most of the
    history is still numbered by many tasks; each chunk is then bounded.
    """
    numbered = number_within(history.select(*HISTORY_COLUMNS), ["structured_at"], history_order())
    record = F.struct(
        F.col("raw_ref_id"), F.col("user_id"), F.col("merchant_id"), F.col("amount"),
        seconds_text(F.col("structured_at")).alias("structured_at"))
    chunked = numbered.withColumn("chunk", F.floor((F.col("rn") - 1) / chunk_rows).cast("int") + 1)
    packed = chunked.groupBy("structured_at", "chunk").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_list(F.struct(F.col("rn"), record.alias("r")))).alias("_items"))
    return packed.select(
        "structured_at", "chunk", "rows",
        F.to_json(F.transform("_items", lambda x: x["r"]), {"ignoreNullFields": "false"})
        .alias("batch_json"))


def latest_history(history: DataFrame, n: int = 15) -> DataFrame:
    """The last ``n`` history rows in curation order, oldest first."""
    order = [F.col("structured_at").asc_nulls_first()] + history_order()
    last = history.orderBy(
        F.col("structured_at").desc_nulls_last(), F.col("raw_ref_id").desc_nulls_last(),
        F.col("user_id").desc_nulls_last(), F.col("merchant_id").desc_nulls_last(),
        F.col("amount").desc_nulls_last()).limit(n)
    w = Window.orderBy(*order)
    return last.select(F.row_number().over(w).cast("int").alias("pos"), *HISTORY_COLUMNS)


def history_dedup(history: DataFrame) -> DataFrame:
    """One row per non-null id: the earliest, ties to the smallest values."""
    w = Window.partitionBy("raw_ref_id").orderBy(
        F.col("structured_at").asc_nulls_last(), F.col("user_id").asc_nulls_last(),
        F.col("merchant_id").asc_nulls_last(), F.col("amount").asc_nulls_last())
    return (history.filter(F.col("raw_ref_id").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select(*HISTORY_COLUMNS))


AUDIT_RESULT = StructType([
    StructField("structured_at", TimestampType()),
    StructField("chunk", IntegerType()),
    StructField("status", StringType()),
    StructField("text", StringType()),
])


def audit_with_model(batches: DataFrame, reviewer: Callable[[str], str]) -> DataFrame:
    """Send every packed batch to ``reviewer`` and record its comment.

    The reviewer runs on the executors, one call per batch; a failure gives a
    ``skipped`` row with the error and never touches the curated data, which
    is written before the audit runs.
    """

    def review(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            status, text = [], []
            for batch_json in part["batch_json"]:
                try:
                    text.append(str(reviewer(batch_json)))
                    status.append("reviewed")
                except Exception as err:
                    text.append(f"audit skipped: {type(err).__name__}: {err}")
                    status.append("skipped")
            yield pd.DataFrame({"structured_at": part["structured_at"], "chunk": part["chunk"],
                                "status": status, "text": text})

    ship_package(batches.sparkSession)
    return batches.select("structured_at", "chunk", "batch_json").mapInPandas(review, AUDIT_RESULT)


def summary_reviewer(batch_json: str) -> str:
    """A deterministic reviewer: counts, total and the largest amount of a batch."""
    import json

    rows = json.loads(batch_json)
    amounts = [r["amount"] for r in rows if isinstance(r.get("amount"), (int, float))]
    defaulted = sum(1 for r in rows if r.get("user_id") in ("Unknown", "None"))
    top = max(amounts) if amounts else 0.0
    return (f"{len(rows)} rows, total {sum(amounts):.2f}, largest {top:.2f}, "
            f"{defaulted} with a defaulted user id")
