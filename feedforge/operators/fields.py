"""Which fields the raw messages carry, found in the messages themselves."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.operators.enforce import DOC, parse_once
from feedforge.session import ship_package

MOST_FIELDS = 100_000  # fields one task holds before it passes their counts on
TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
COUNTS = "source_topic string, path string, type string, rows long, first_landed long, last_landed long"


def fields_of(text: str) -> set[tuple[str, str]]:
    """The (path, type) of every value in a JSON text, at any depth."""
    found = set()
    waiting = [("$", json.loads(text, parse_int=float))]
    while waiting:
        path, value = waiting.pop()
        found.add((path, TYPES[type(value)]))
        if isinstance(value, dict):
            # Half of a surrogate pair has no UTF-8 form and becomes a question mark.
            waiting += [(f"{path}.{key}".encode("utf-8", "replace").decode(), child) for key, child in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", child) for child in value]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str, str], list[int]] = {}

    def rows() -> pa.RecordBatch:
        columns = [*zip(*counts)] + [*zip(*counts.values())]
        types = [pa.string()] * 3 + [pa.int64()] * 3
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                               names=["source_topic", "path", "type", "rows", "first_landed", "last_landed"])

    for batch in batches:
        for topic, landed, text in zip(*(column.to_pylist() for column in batch.columns)):
            for path, kind in fields_of(text):
                seen = counts.setdefault((topic, path, kind), [0, landed, landed])
                seen[0] += 1
                seen[1], seen[2] = min(seen[1], landed), max(seen[2], landed)
        if len(counts) > MOST_FIELDS:
            yield rows()
            counts.clear()
    if counts:
        yield rows()


def payload_fields(landing: DataFrame) -> DataFrame:
    """Per topic, path and type: the landed rows with such a value, and when they first and last landed.

    ``$`` is the whole message, ``.key`` a member, ``[]`` any element of an
    array.  Payloads that are not one JSON value are left out.  Messages nest
    to any depth, so each is walked once, in Python; every task counts its own
    fields, and only these counts are shuffled.
    """
    ship_package(landing.sparkSession)
    parsed = parse_once(landing.select("source_topic", "landed_at", "raw_payload")).filter(F.col(DOC).isNotNull())
    texts = parsed.select("source_topic", F.unix_micros("landed_at").alias("landed"), "raw_payload")
    return texts.mapInArrow(_count_fields, COUNTS).groupBy("source_topic", "path", "type").agg(
        F.sum("rows").alias("rows"), F.timestamp_micros(F.min("first_landed")).alias("first_landed"),
        F.timestamp_micros(F.max("last_landed")).alias("last_landed"))
