"""Jobs over the raw landing zone: identity, parsing and enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.operators import enforce as E
from feedforge.operators import fingerprint as FP
from feedforge.operators.fields import payload_fields as fields_in
from feedforge.operators.incremental import landing_projection as project_records
from feedforge.operators.incremental import union_sources as union_frames
from feedforge.session import prepare_session
from feedforge.sources.tables import landing_scan as scan_landing
from feedforge.sources.tables import read_table, table_path


def _landing(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "landed_messages")


def landing_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row with the six declared landing columns."""
    prepare_session(spark)
    return scan_landing(spark, table_path(root, "landed_messages"))


def row_ordinal(spark: SparkSession, root: str) -> DataFrame:
    return FP.row_ordinal(_landing(spark, root))


def row_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return FP.row_fingerprint(_landing(spark, root))


def landing_as_text(spark: SparkSession, root: str) -> DataFrame:
    return FP.landing_as_text(_landing(spark, root))


def landing_projection(spark: SparkSession, root: str) -> DataFrame:
    """Pending broker records projected to landing rows with one run time."""
    prepare_session(spark)
    return project_records(read_table(spark, root, "feed_records"))


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows plus freshly projected broker records, duplicates kept."""
    prepare_session(spark)
    records = project_records(read_table(spark, root, "feed_records"))
    return union_frames(_landing(spark, root), records)


def parse_payload(spark: SparkSession, root: str) -> DataFrame:
    return E.parse_payload(_landing(spark, root))


def detect_shape(spark: SparkSession, root: str) -> DataFrame:
    return E.detect_shape(_landing(spark, root))


def extract_graph(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_shape(_landing(spark, root), E.GRAPH)


def extract_document(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_shape(_landing(spark, root), E.DOCUMENT)


def extract_keyvalue(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_shape(_landing(spark, root), E.KEYVALUE)


def enforce_schema(spark: SparkSession, root: str) -> DataFrame:
    """Accepted landed rows as the five history columns, one run time."""
    return E.enforce_schema(_landing(spark, root))


def reject_corrupt(spark: SparkSession, root: str) -> DataFrame:
    return E.reject_corrupt(_landing(spark, root))


def payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """The fields that each topic's messages carry, with types, counts and landing times."""
    return fields_in(_landing(spark, root))
