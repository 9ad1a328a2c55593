"""Spend analytics over transactions: totals, anomalies, velocity, rankings.

All money sums are exact decimals of amounts rounded half-up to cents.
Per-user statistics leave out the default ids ``Unknown`` and ``None``,
which gather unrelated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.functions.money import cents, sum_cents
from feedforge.operators.ordering import exact_quantiles
from feedforge.operators.transactions import DEFAULTED_IDS, POSITION
from feedforge.session import staged

HOUR_MICROS = 3_600_000_000
GROUP_MICROS = 6 * HOUR_MICROS


def merchant_totals(tx: DataFrame) -> DataFrame:
    return tx.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("tx_count"), sum_cents(F.col("amount")).alias("total_amount"))


def transaction_graph(tx: DataFrame) -> DataFrame:
    """Weighted user-to-merchant edges; the vertex lists are the distinct ends."""
    return tx.groupBy(F.col("user_id").alias("src"), F.col("merchant_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("tx_count"), sum_cents(F.col("amount")).alias("total_amount"),
    ).select("src", "dst", F.lit("TRANSACTED").alias("type"), "tx_count", "total_amount")


def graph_vertices_of(edges: DataFrame) -> DataFrame:
    """User and Merchant vertices of :func:`transaction_graph` edges."""
    users = edges.select(F.col("src").alias("id"), F.lit("User").alias("label"))
    merchants = edges.select(F.col("dst").alias("id"), F.lit("Merchant").alias("label"))
    return users.unionByName(merchants).distinct()


def user_quartiles(tx: DataFrame) -> DataFrame:
    """Exact continuous Q1 and Q3 of each real user's amounts.

    Computed by :func:`exact_quantiles`, so the amounts of a very active user
    are ranked by many tasks rather than gathered into one.
    """
    real = tx.filter(~F.col("user_id").isin(DEFAULTED_IDS))
    return exact_quantiles(real, "user_id", "amount", {"q1": 0.25, "q3": 0.75})


def amount_anomalies(tx: DataFrame) -> DataFrame:
    """Transactions with an unusually high amount for the user (above
    Q3 + 1.5 IQR), a non-positive amount, or a defaulted id."""
    fences = user_quartiles(tx)
    # Default ids have no quartiles; they pass around the join, where each would be one hot key.
    default = F.col("user_id").isin(DEFAULTED_IDS)
    joined = tx.filter(~default).join(fences, "user_id", "left").unionByName(tx.filter(default), allowMissingColumns=True)
    high = F.coalesce(F.col("amount") > F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
                      F.lit(False))
    flagged = joined.select(
        *POSITION, "user_id", "merchant_id", "amount",
        high.alias("high_amount"),
        (F.col("amount") <= 0).alias("nonpositive"),
        (F.col("user_id").isin(DEFAULTED_IDS) | F.col("merchant_id").isin(DEFAULTED_IDS))
        .alias("defaulted_id"),
    )
    return flagged.filter(F.col("high_amount") | F.col("nonpositive") | F.col("defaulted_id"))


def trailing_hour(tx: DataFrame, key: str) -> DataFrame:
    """Count and exact total of the same ``key``'s transactions in the trailing hour.

    Each is the running sum up to the row less the running sum up to just over
    an hour before it.  Both only ever move forward, so the cost grows with the
    rows and not with how many share an hour.  Both bounds and ties are included.
    Groups hold one key's rows of a few hours, so a very active user or merchant
    is spread over many tasks instead of one.  Only the rows of a group's last
    hour enter the next group too, where they count for the rows that follow.
    """
    time = F.unix_micros(F.col("event_ts"))
    group, next_hour = (t - F.pmod(t, F.lit(GROUP_MICROS)) for t in (time, time + HOUR_MICROS))
    grouped = tx.select(*POSITION, key, "event_ts", cents(F.col("amount")).alias("_cents"), time.alias("_t"),
                        group.alias("_own"), F.explode(F.array_distinct(F.array(group, next_hour))).alias("_group"))
    by_time = Window.partitionBy(key, "_group").orderBy("_t")
    so_far = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    over_an_hour_ago = by_time.rangeBetween(Window.unboundedPreceding, -HOUR_MICROS - 1)

    def trailing(total: Column) -> Column:
        return F.coalesce(total.over(so_far), F.lit(0)) - F.coalesce(total.over(over_an_hour_ago), F.lit(0))

    counted = grouped.select(
        *POSITION, key, "event_ts", "_own", "_group",
        trailing(F.count(F.lit(1))).alias("tx_count_1h"),
        trailing(F.count("_cents")).alias("_known"),
        trailing(F.sum("_cents")).alias("_total"),
    )
    return counted.filter(F.col("_own") == F.col("_group")).select(
        *POSITION, key, "event_ts", "tx_count_1h",
        F.when(F.col("_known") > 0, F.col("_total")).cast("decimal(38,2)").alias("amount_1h"))


def user_velocity(tx: DataFrame, threshold: int = 3) -> DataFrame:
    """Each transaction with its user's trailing-hour count and total; flagged
    at ``threshold`` or more transactions."""
    return trailing_hour(tx, "user_id").withColumn(
        "velocity_flag", F.col("tx_count_1h") >= threshold)


def merchant_velocity(tx: DataFrame, threshold: int = 20) -> DataFrame:
    """Each transaction with its merchant's trailing-hour count and total; a
    burst is ``threshold`` or more transactions in the hour."""
    real = tx.filter(F.col("event_ts").isNotNull() & ~F.col("merchant_id").isin(DEFAULTED_IDS))
    return trailing_hour(real, "merchant_id").withColumn(
        "burst", F.col("tx_count_1h") >= threshold)


def user_daily_spend(tx: DataFrame) -> DataFrame:
    return tx.groupBy("user_id", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        sum_cents(F.col("amount")).alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.count_distinct("merchant_id").alias("merchants"),
    )


def top_merchants_daily(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the largest totals per day.

    The ranking filter on ``row_number`` lets Spark keep only the top rows of
    each day inside every task before the shuffle.
    """
    daily = (tx.filter(F.col("event_ts").isNotNull() & ~F.col("merchant_id").isin(DEFAULTED_IDS))
             .groupBy(F.to_date("event_ts").alias("day"), "merchant_id")
             .agg(sum_cents(F.col("amount")).alias("total_amount"),
                  F.count(F.lit(1)).alias("tx_count")))
    w = Window.partitionBy("day").orderBy(F.col("total_amount").desc(), F.col("merchant_id").asc())
    return daily.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("day", F.col("rank").cast("int"), "merchant_id", "total_amount", "tx_count")


def distinct_users_per_merchant_approx(tx: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct users per merchant from mergeable HLL sketches.

    With ``lg_k = 14`` the relative standard error is about 0.8%, and small
    counts are held as exact coupon lists.  A merchant without known users has 0.
    """
    user = F.when(~F.col("user_id").isin(DEFAULTED_IDS), F.col("user_id"))
    return tx.groupBy("merchant_id").agg(F.coalesce(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(user, lg_k))).cast("bigint"), F.lit(0))
        .alias("users_est"))


def amount_quantiles_approx(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return tx.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("tx_count"), q.alias("_q")) \
        .select("merchant_id", "tx_count", F.col("_q")[0].alias("p50"),
                F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_users_approx(tx: DataFrame, share: float = 0.01) -> DataFrame:
    """Users with at least ``share`` of all transactions.

    Counts are combined inside each task before the shuffle, so the work is
    one small row per user and task.  The counts are staged, since both the
    total and the result are taken from them.
    """
    counts = staged(tx.groupBy("user_id").agg(F.count(F.lit(1)).alias("count_est")))
    total = counts.select(F.sum("count_est")).scalar()
    return counts.filter(F.col("count_est") >= total * F.lit(share))
