"""Jobs that watch feed health over the landing zone and pending records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.operators import feeds as FD
from feedforge.session import prepare_session
from feedforge.sources.tables import read_table


def _landing(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "landed_messages")


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return FD.feed_reconciliation(_landing(spark, root))


def quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    return FD.quarantine_reasons(_landing(spark, root))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    landing = _landing(spark, root)
    return FD.offset_gaps(FD.observed_positions(landing, read_table(spark, root, "feed_records")))


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    return FD.redelivered_messages(_landing(spark, root))


def duplicate_tx_ids(spark: SparkSession, root: str) -> DataFrame:
    return FD.duplicate_tx_ids(_landing(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return FD.late_arrivals(_landing(spark, root))


def landing_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return FD.landing_lag_quantiles(_landing(spark, root))


def topic_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    return FD.topic_hourly_volume(_landing(spark, root))
