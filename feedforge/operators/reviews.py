"""Analysts' risk reviews: what they say about customers, their transactions and those linked to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.functions.money import CENTS, cents
from feedforge.operators.identity import MAX_CUSTOMERS, usable_links
from feedforge.operators.spend import HOUR_MICROS
from feedforge.operators.transactions import POSITION
from feedforge.session import staged, work_dir

HIGH_RISK = 0.8
REVIEW = ["reviewed_at", "review_id", "risk_score"]  # the largest such struct is the latest review


def risky_customers(reviews: DataFrame, least: float = HIGH_RISK) -> DataFrame:
    """Customers whose latest review gives a score of ``least`` or more."""
    latest = reviews.groupBy("customer_id").agg(F.max(F.struct(*REVIEW)).alias("latest"))
    return latest.filter(F.col("latest.risk_score") >= least).select("customer_id")


def risk_distance(edges: DataFrame, vertices: DataFrame, reviews: DataFrame,
                  max_customers: int = MAX_CUSTOMERS) -> DataFrame:
    """Every customer's links to the nearest risky customer, and who that is.

    The search starts from all risky customers at once and moves one shared
    identifier further each round, until it reaches nobody new.  A round
    starts from the customers that the last one reached, and these can only
    meet customers of their own round, the one before and the next.  So a round
    compares with two earlier ones, not with everybody found so far.  Each is
    a written table, and a lost executor repeats one round at most.
    """
    spark = edges.sparkSession
    found = work_dir(spark, "risk-distance")
    links = usable_links(edges, max_customers).select(
        F.col("src").alias("customer_id"), F.struct("type", "dst").alias("identifier"))
    shared = links.groupBy("identifier").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = staged(links.join(shared, "identifier", "left_semi"))
    customers = (vertices.filter("label = 'Customer'").select(F.col("id").alias("customer_id"))
                 .unionByName(edges.select(F.col("src").alias("customer_id"))).distinct())
    reached = customers.join(risky_customers(reviews), "customer_id", "left_semi").withColumn(
        "nearest_id", F.col("customer_id"))
    levels: list[DataFrame] = []
    while True:
        path = f"{found}/steps={len(levels)}"
        reached.write.parquet(path)
        level = spark.read.schema("customer_id STRING, nearest_id STRING").parquet(path)
        levels.append(level)
        if level.isEmpty():
            break
        nearest = F.min("nearest_id").alias("nearest_id")
        at = links.join(level, "customer_id").groupBy("identifier").agg(nearest)
        reached = links.join(at, "identifier").groupBy("customer_id").agg(nearest)
        for earlier in levels[-2:]:
            reached = reached.join(earlier, "customer_id", "left_anti")
    distances = spark.read.schema("customer_id STRING, nearest_id STRING, steps INT").parquet(found)
    return customers.join(distances, "customer_id", "left").select("customer_id", "steps", "nearest_id")


def _so_far(events: DataFrame, keys: list[str], measures: dict[str, tuple]) -> DataFrame:
    """Per ``keys`` and hour: each measure over all earlier hours."""
    hours = events.groupBy(*keys, "_hour").agg(*[f(value).alias(name) for name, (f, value, _) in measures.items()])
    before = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    return hours.select(*keys, "_hour", *[f(name).over(before).alias(f"_past_{name}")
                                          for name, (f, _, _) in measures.items()])


def transaction_context(tx: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each transaction with what was known about its user at that moment.

    Counts, totals and times cover the user's transactions at strictly earlier
    event times, and the score is that of the latest review up to the
    transaction.  ``tx`` is read several times, so it should be staged.

    Rows are compared inside one hour of one user.  All earlier hours come
    from one row of totals per user and hour, so a very active user's
    transactions are spread over many tasks.
    """
    micros = F.unix_micros("event_ts")
    review = reviews.filter("customer_id IS NOT NULL AND reviewed_at IS NOT NULL").select(
        F.col("customer_id").alias("user_id"), F.col("reviewed_at").alias("event_ts"), F.struct(*REVIEW).alias("_review"))
    events = (tx.select(*POSITION, "user_id", "merchant_id", "event_ts", "amount", F.lit(1).alias("_tx"))
              .unionByName(review, allowMissingColumns=True)
              .withColumn("_time", micros).withColumn("_hour", F.floor(micros / F.lit(HOUR_MICROS))))
    own = F.col("_tx") == 1
    # name: (combining function, value, end of the frame relative to the row's own time)
    of_user = {"tx_before": (F.sum, F.col("_tx"), -1), "spent_before": (F.sum, cents(F.col("amount")), -1),
               "last_ts": (F.max, F.when(own, F.col("event_ts")), -1), "_latest": (F.max, F.col("_review"), 0)}
    of_pair = {"merchant_before": (F.sum, F.col("_tx"), -1)}
    out = events
    for keys, measures in ((["user_id"], of_user), (["user_id", "merchant_id"], of_pair)):
        inside = Window.partitionBy(*keys, "_hour").orderBy("_time")
        out = out.withColumns({name: f(value).over(inside.rangeBetween(Window.unboundedPreceding, end))
                               for name, (f, value, end) in measures.items()})
    out = out.filter(own).join(_so_far(events, ["user_id"], of_user), ["user_id", "_hour"]).join(
        _so_far(events.filter(own), ["user_id", "merchant_id"], of_pair), ["user_id", "merchant_id", "_hour"])

    def total(name: str, kind: str) -> Column:
        zero = F.lit(0).cast(kind)
        return (F.coalesce(name, zero) + F.coalesce(f"_past_{name}", zero)).cast(kind).alias(name)

    return out.select(
        *POSITION, "user_id", "merchant_id", "event_ts", "amount", total("tx_before", "bigint"),
        total("spent_before", CENTS), F.greatest("last_ts", "_past_last_ts").alias("last_ts"),
        total("merchant_before", "bigint"),
        F.greatest("_latest", "_past__latest")["risk_score"].alias("risk_score"))
