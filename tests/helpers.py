"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedforge.schemas import LANDING

T0 = dt.datetime(2026, 3, 4, 10, 15, 30, 400123, tzinfo=dt.timezone.utc)


def landing_rows(spark: SparkSession, rows) -> DataFrame:
    """Landing rows from (topic, payload) or full six-tuples."""
    full = []
    for i, r in enumerate(rows):
        if len(r) == 2:
            topic, payload = r
            full.append((topic, payload, T0, 0, i, T0))
        else:
            full.append(tuple(r))
    return spark.createDataFrame(full, LANDING)
