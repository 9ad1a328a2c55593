"""Jobs over order documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.operators import orders as O
from feedforge.session import prepare_session
from feedforge.sources.tables import read_table


def _orders(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "order_docs")


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    return O.order_documents(_orders(spark, root))


def order_nesting(spark: SparkSession, root: str) -> DataFrame:
    return O.order_nesting(O.order_documents(_orders(spark, root)))


def order_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return O.order_total_mismatch(_orders(spark, root))


def warehouse_sku_volume(spark: SparkSession, root: str) -> DataFrame:
    return O.warehouse_sku_volume(_orders(spark, root))


def order_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    return O.order_payment_totals(_orders(spark, root))


def sku_pairs(spark: SparkSession, root: str) -> DataFrame:
    return O.sku_pairs(_orders(spark, root))
