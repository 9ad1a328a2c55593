"""Screening incoming transactions against what is already known of their users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedforge.operators.enforce import accepted, enforce
from feedforge.operators.identity import risk_scores
from feedforge.operators.transactions import DEFAULTED_IDS, POSITION, transactions
from feedforge.streaming.land import landing_stream


def known_pairs(landing: DataFrame) -> DataFrame:
    """Distinct (user, merchant) pairs of all landed transactions: the compact index that screening reads."""
    tx = transactions(landing).filter(~F.col("user_id").isin(DEFAULTED_IDS))
    return tx.select("user_id", "merchant_id").distinct()


def screened(records: DataFrame, pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Accepted transactions of real users in a stream of broker records, each position once.

    ``risk_score`` is the user's risk in the identity graph.  ``new_merchant``
    is true when ``pairs`` lacks the user and merchant; other records of the
    stream never change it, so the order of arrival doesn't matter.
    """
    tx = accepted(enforce(landing_stream(records))).filter(~F.col("user_id").isin(DEFAULTED_IDS))
    risk = risk_scores(vertices).withColumnRenamed("customer_id", "user_id")
    return (tx.join(risk, "user_id", "left")
            .join(pairs.withColumn("known", F.lit(True)), ["user_id", "merchant_id"], "left")
            .select(*POSITION, "event_ts", "user_id", "merchant_id", "amount", "risk_score",
                    F.col("known").isNull().alias("new_merchant")))


def start_screening(records: DataFrame, pairs: DataFrame, vertices: DataFrame, out: str,
                    checkpoint: str) -> StreamingQuery:
    """Append screened transactions to the table ``out``; resumes from ``checkpoint``.

    A micro-batch reads the pairs and the risk scores, never the landed
    messages.  Both should be stored tables, as every micro-batch reads them anew.
    """
    return (screened(records, pairs, vertices).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
