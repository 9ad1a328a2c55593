"""Finding the rows of a large table whose ids are in a set of any size, without a shuffle of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def mark_members(rows: DataFrame, ids: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with a boolean ``name``: true wherever ``column`` is in ``ids``, and for a few other rows.

    Each id sets one bit of a bitmap, and only that bitmap is broadcast: at
    most 4 MB, however many ids there are.  Ids that share a bit are told apart
    by a join with ``ids`` afterwards, which then shuffles the marked rows only.
    A null is never marked.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(BITS)) + 1
    bitmap = (ids.filter(F.col(column).isNotNull()).select(bit.alias("_bit"))
              .groupBy(F.bitmap_bucket_number("_bit").alias("_bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits")))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (place % 8).cast("int")) == 1
    return (rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(bit) == F.col("_bucket"), "left")
            .withColumn(name, F.col(column).isNotNull() & F.coalesce(found, F.lit(False)))
            .drop("_bucket", "_bits"))
