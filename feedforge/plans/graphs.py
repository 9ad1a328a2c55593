"""Jobs over sessions and the identity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.operators import identity as ID
from feedforge.operators import sessions as SE
from feedforge.operators.audit import history_dedup
from feedforge.operators.reviews import risk_distance as distance_to_risk
from feedforge.schemas import EDGE, VERTEX
from feedforge.session import prepare_session, work_dir
from feedforge.sources.lake import lake_folders, publish, read_folders, write_folder
from feedforge.sources.tables import read_table, table_path


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, name)


def session_records(spark: SparkSession, root: str) -> DataFrame:
    return SE.session_records(_t(spark, root, "session_entries"))


def identity_graph(spark: SparkSession, root: str) -> DataFrame:
    return SE.identity_edges(SE.session_records(_t(spark, root, "session_entries")))


def cart_items(spark: SparkSession, root: str) -> DataFrame:
    return SE.cart_items(SE.session_records(_t(spark, root, "session_entries")))


def session_unknown_devices(spark: SparkSession, root: str) -> DataFrame:
    return SE.session_unknown_devices(SE.session_records(_t(spark, root, "session_entries")),
                                      _t(spark, root, "graph_edges"))


def shared_identifier_links(spark: SparkSession, root: str) -> DataFrame:
    return ID.shared_identifier_links(_t(spark, root, "graph_edges"),
                                      _t(spark, root, "graph_vertices"))


def identifier_fanout(spark: SparkSession, root: str) -> DataFrame:
    return ID.identifier_fanout(_t(spark, root, "graph_edges"))


def shared_ip_bursts(spark: SparkSession, root: str) -> DataFrame:
    return ID.shared_ip_bursts(_t(spark, root, "graph_edges"))


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return ID.identity_clusters(_t(spark, root, "graph_edges"), _t(spark, root, "graph_vertices"))


def cluster_risk(spark: SparkSession, root: str) -> DataFrame:
    vertices = _t(spark, root, "graph_vertices")
    return ID.cluster_risk(ID.identity_clusters(_t(spark, root, "graph_edges"), vertices), vertices)


def risk_distance(spark: SparkSession, root: str) -> DataFrame:
    """How many shared addresses or devices separate each customer from the nearest risky one."""
    return distance_to_risk(_t(spark, root, "graph_edges"), _t(spark, root, "graph_vertices"),
                            _t(spark, root, "risk_reviews"))


def customer_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    return ID.customer_activity_profile(history_dedup(_t(spark, root, "structured_history")),
                                        _t(spark, root, "graph_vertices"))


def encode_session(spark: SparkSession, root: str) -> DataFrame:
    """Every valid session as an entry of the key-value store."""
    return SE.encode_sessions(SE.session_records(_t(spark, root, "session_entries")))


def session_guardrail(spark: SparkSession, root: str) -> DataFrame:
    """Active sessions with the risk of their customer and of others on the same address or device."""
    sessions = SE.valid_sessions(SE.session_records(_t(spark, root, "session_entries")))
    return ID.session_guardrail(sessions, _t(spark, root, "graph_edges"), _t(spark, root, "graph_vertices"))


def merge_sessions(spark: SparkSession, lake: str, sessions: DataFrame) -> DataFrame:
    """Add what the sessions show and the lake's identity graph lacks, in one change of both tables.

    The lake's ``vertices`` and ``edges`` keep all they hold.  Returns the
    merged vertices: whether this merge added them, and their distinct edges.
    """
    found = SE.identity_edges(sessions).persist()
    tables = lake_folders(spark, lake)
    vertices = read_folders(spark, tables.get("vertices", []), VERTEX)
    edges = read_folders(spark, tables.get("edges", []), EDGE)
    new_vertices = write_folder(ID.missing_vertices(SE.identity_vertices(found), vertices), lake, "vertices")
    new_edges = write_folder(ID.missing_edges(found, edges), lake, "edges")
    found.unpersist()
    publish(spark, lake, {"vertices": [*tables.get("vertices", []), new_vertices],
                          "edges": [*tables.get("edges", []), new_edges]})
    merged = vertices.withColumn("is_new", F.lit(False)).unionByName(
        read_folders(spark, [new_vertices], VERTEX).withColumn("is_new", F.lit(True)))
    links = ID.link_counts(edges.unionByName(read_folders(spark, [new_edges], EDGE)))
    return merged.join(links, "id", "left").select(
        "id", "label", "is_new", F.coalesce("links", F.lit(0)).cast("bigint").alias("links"))


def identity_graph_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Merge the active sessions into the stored identity graph."""
    sessions = SE.session_records(_t(spark, root, "session_entries"))
    lake = work_dir(spark, "identity-graph")
    publish(spark, lake, {"vertices": [table_path(root, "graph_vertices")],
                          "edges": [table_path(root, "graph_edges")]})
    return merge_sessions(spark, lake, sessions)
