"""Timestamp text in UTC; requires the UTC session time zone set by
:func:`feedforge.session.prepare_session`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def micros_text(ts: Column) -> Column:
    return F.date_format(ts, MICROS_FORMAT)


def seconds_text(ts: Column) -> Column:
    return F.date_format(ts, SECONDS_FORMAT)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
