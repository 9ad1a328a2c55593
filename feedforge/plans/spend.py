"""Jobs over transactions: accepted landed rows, one per broker position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.operators import spend as S
from feedforge.operators.merchants import resolve_merchants
from feedforge.operators.reviews import transaction_context as context_of
from feedforge.operators.transactions import merchant_first_seen as first_seen
from feedforge.operators.transactions import real_users, transactions
from feedforge.session import prepare_session, staged
from feedforge.sources.tables import read_table


def _tx(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return transactions(read_table(spark, root, "landed_messages"))


def merchant_totals(spark: SparkSession, root: str) -> DataFrame:
    """Across all three feeds: each merchant's transaction count and exact total."""
    return S.merchant_totals(_tx(spark, root))


def amount_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and the flagged rows both read the transactions: staged once."""
    return S.amount_anomalies(staged(_tx(spark, root)))


def user_velocity(spark: SparkSession, root: str) -> DataFrame:
    return S.user_velocity(real_users(_tx(spark, root)))


def merchant_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Merchant-side velocity: trailing-hour counts per merchant, bursts flagged."""
    return S.merchant_velocity(_tx(spark, root))


def user_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    return S.user_daily_spend(real_users(_tx(spark, root)))


def top_merchants_daily(spark: SparkSession, root: str) -> DataFrame:
    return S.top_merchants_daily(_tx(spark, root))


def distinct_users_per_merchant_approx(spark: SparkSession, root: str) -> DataFrame:
    return S.distinct_users_per_merchant_approx(_tx(spark, root))


def amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return S.amount_quantiles_approx(_tx(spark, root))


def heavy_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return S.heavy_users_approx(_tx(spark, root))


def transaction_graph(spark: SparkSession, root: str) -> DataFrame:
    return S.transaction_graph(_tx(spark, root))


def merchant_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """When each user first and last bought at each merchant."""
    return first_seen(_tx(spark, root))


def merchant_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with one merchant identity across the feeds."""
    return resolve_merchants(_tx(spark, root), read_table(spark, root, "tx_requests"))


def transaction_context(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with what was known about its user when it happened."""
    return context_of(staged(real_users(_tx(spark, root))), read_table(spark, root, "risk_reviews"))
