"""Dealing documents into training shards that all hold the same mixture of sources.

Proportional stratified interleaving: rows are shuffled by a seeded hash
within each source, the k-th of a source's n rows gets the fractional rank
(k - 1/2) / n, and all rows are sorted by it.  Every stretch of that order
holds each source in proportion, so cutting it into equal stretches gives
shards that match the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.operators.ordering import number_within
from feedforge.session import staged


def interleaved_shards(docs: DataFrame, shards: int = 16, seed: int = 17, id_col: str = "doc_id",
                       text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one.  Shard sizes in rows differ by
    at most one and slots run from 0 without gaps.  A null text has no bytes, a
    null source is a source of its own, and repeated rows are dealt each.
    Rows are numbered over range partitions, so a source may be of any size.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("_source"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
        .withColumn("_shuffle", F.xxhash64(F.lit(seed), "_id", "text_crc32")))
    sources = rows.groupBy("_source").agg(F.count(F.lit(1)).alias("_rows"))
    total = rows.count()
    ranked = number_within(rows, ["_source"], [F.col("_shuffle"), F.col("_id"), F.col("text_crc32"),
                                               F.col("size")], "_rank")
    s = sources.select(F.col("_source").alias("_of"), "_rows")
    mixed = ranked.join(s, F.col("_source").eqNullSafe(F.col("_of"))).withColumn(
        "_part_done", (F.col("_rank") - 0.5) / F.col("_rows")).drop("_of", "_rows", "_rank")
    placed = number_within(mixed, [], [F.col("_part_done"), F.xxhash64("_source", F.lit(seed)),
                                       F.col("_source"), F.col("_shuffle"), F.col("_id"),
                                       F.col("text_crc32"), F.col("size")], "_place")
    shard = f"((_place - 1) * {shards} div {max(total, 1)})"
    first = f"(({shard} * {total} + {shards - 1}) div {shards})"
    return placed.select(F.col("_id").alias(id_col), "size", "text_crc32",
                         F.expr(shard).cast("int").alias("shard"),
                         F.expr(f"_place - 1 - {first}").alias("slot"))
