"""Stable identity of landed rows.

A landed row is identified by its broker position, topic, payload and
landing time.  The position (``partition:offset``) keeps identical messages
apart, and nothing depends on file names, file order or partitioning, so the
id survives re-reading, compaction and repartitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions.timefmt import micros_text


def position(partition: Column | str = "source_partition",
             offset: Column | str = "source_offset") -> Column:
    """Broker position as text, ``partition:offset`` in decimal."""
    return F.concat_ws(":", F.col(partition) if isinstance(partition, str) else partition,
                       F.col(offset) if isinstance(offset, str) else offset)


def _text_or_none(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def fingerprint(df: DataFrame | None = None) -> Column:
    """MD5 hex of ``position_topic_payload_landedAt`` (see module doc).

    A null payload contributes the text ``None``; the landing time is UTC
    text with six fraction digits.
    """
    text = F.concat_ws(
        "_",
        _text_or_none(position()),
        _text_or_none(F.col("source_topic")),
        _text_or_none(F.col("raw_payload")),
        _text_or_none(micros_text(F.col("landed_at"))),
    )
    return F.md5(text)


def row_ordinal(landing: DataFrame) -> DataFrame:
    """Each landed row with its position text."""
    return landing.select("source_topic", "source_partition", "source_offset",
                          position().alias("position"))


def row_fingerprint(landing: DataFrame) -> DataFrame:
    """Each landed row with its stable id."""
    return landing.select("source_topic", "source_partition", "source_offset",
                          "landed_at", fingerprint().alias("raw_ref_id"))


def landing_as_text(landing: DataFrame) -> DataFrame:
    """Landed rows as the curation step receives them: four text columns."""
    return landing.select(
        fingerprint().alias("rowid"),
        F.coalesce(F.col("source_topic"), F.lit("None")).alias("source_topic"),
        F.coalesce(F.col("raw_payload"), F.lit("None")).alias("raw_payload"),
        F.coalesce(micros_text(F.col("landed_at")), F.lit("None")).alias("landed_at"),
    )
