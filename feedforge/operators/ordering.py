"""Row numbers inside groups without sending a group to one task.

A window or a collecting aggregate keyed by the group puts every row of a
group in one task; when one group holds a large share of the rows that task
dominates.
Here the rows are range-partitioned on the full sort key, so a large group
spans many tasks.  Each task counts its rows per group, a small table of
those counts gives every (task, group) its starting number, and rows are
numbered locally from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rn",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``, the 1-based position of each row in its group under ``order``.

    ``order`` must be a total order up to identical rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumn("_part", F.spark_partition_id()) \
                   .withColumn("_seq", F.monotonically_increasing_id())
    staged = ranged.checkpoint(eager=True)
    counts = staged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_seq").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_part") \
              .rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    s = starts.select(F.col("_part").alias("_s_part"),
                      *[F.col(g).alias("_s_" + g) for g in group], "_first", "_before")
    cond = F.col("_part") == F.col("_s_part")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col("_s_" + g))
    return (staged.join(s, cond)
            .withColumn(name, F.col("_before") + F.col("_seq") - F.col("_first") + 1)
            .drop("_part", "_seq", "_first", "_before", "_s_part", *["_s_" + g for g in group]))


def exact_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float],
                    partitions: int | None = None) -> DataFrame:
    """Exact continuous quantiles of ``value`` per ``group``.

    The q-quantile interpolates linearly between the values at 0-based ranks
    ``floor(q(n-1))`` and ``ceil(q(n-1))`` of the ascending values.  Values
    are first counted per (group, value), which combines inside each task.
    The counts are range-partitioned on (group, value), so a group with many
    distinct values spans many tasks; each task sums its slice, and a small
    table of slice totals turns local sums into ranks.  Only the rows holding
    the wanted ranks are brought together per group.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.filter(F.col(value).isNotNull()).groupBy(group, value) \
        .agg(F.count(F.lit(1)).alias("_cnt"))
    ranged = counts.repartitionByRange(n_parts, group, value) \
        .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy("_part", group).orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_cnt").over(local_w), F.lit(0)))
    slices = ranged.groupBy("_part", group).agg(F.sum("_cnt").alias("_slice"))
    slice_w = Window.partitionBy(group).orderBy("_part")
    starts = slices.select(
        "_part", group,
        F.coalesce(F.sum("_slice").over(slice_w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"),
        F.sum("_slice").over(Window.partitionBy(group)).alias("_n"))
    ranked = local.join(starts, ["_part", group]).select(
        group, value, "_cnt", "_n", (F.col("_start") + F.col("_local")).alias("_before"))
    hits = []
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (idx >= F.col("_before")) & (idx < F.col("_before") + F.col("_cnt"))
            hits.append(F.max(F.when(hit, F.col(value))).alias(f"_{name}_{side}"))
    picked = ranked.groupBy(group).agg(F.first("_n").alias("_n"), *hits)
    out = [F.col(group)]
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return picked.select(*out)
