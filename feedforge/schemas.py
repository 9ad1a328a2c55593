"""Declared schemas of every stored table; reads never infer."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Topic names of the three envelope shapes.
GRAPH_TOPIC = "neo4j-tx-topic"
DOCUMENT_TOPIC = "mongo-tx-topic"
KEYVALUE_TOPIC = "redis-tx-topic"

# Producer mode labels, matched exactly and case-sensitively.
GRAPH_MODE = "Graph (Neo4j)"
DOCUMENT_MODE = "Document (MongoDB)"

# Spark's broker record columns (the Kafka source schema).
BROKER_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Records as the file stand-in of the topic sink stores them: unkeyed, with
# optional headers that carry the producer's own ids.
PUBLISHED_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("headers", ArrayType(StructType([
        StructField("key", StringType()),
        StructField("value", BinaryType()),
    ]))),
])

# Raw landing zone: three columns of the original design plus the broker
# position and broker time, which stable ids and velocity need.
LANDING = StructType([
    StructField("source_topic", StringType()),
    StructField("raw_payload", StringType()),
    StructField("landed_at", TimestampType()),
    StructField("source_partition", IntegerType()),
    StructField("source_offset", LongType()),
    StructField("event_ts", TimestampType()),
])

LANDING_COLUMNS = [f.name for f in LANDING.fields]

# Curated history: five columns, in this order.
HISTORY = StructType([
    StructField("raw_ref_id", StringType()),
    StructField("user_id", StringType()),
    StructField("merchant_id", StringType()),
    StructField("amount", DoubleType()),
    StructField("structured_at", TimestampType()),
])

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

QUARANTINE = StructType([
    StructField("raw_ref_id", StringType()),
    StructField("source_topic", StringType()),
    StructField("source_partition", IntegerType()),
    StructField("source_offset", LongType()),
    StructField("raw_payload", StringType()),
    StructField("reject_reason", StringType()),
    StructField("structured_at", TimestampType()),
])

TX_REQUEST = StructType([
    StructField("request_id", LongType()),
    StructField("tx_id", StringType()),
    StructField("user_id", StringType()),
    StructField("merchant_id", StringType()),
    StructField("merchant_name", StringType()),
    StructField("amount", DoubleType()),
    StructField("mode", StringType()),
    StructField("requested_at", TimestampType()),
])

MODEL_REPLY = StructType([
    StructField("reply_id", LongType()),
    StructField("mode", StringType()),
    StructField("reply_text", StringType()),
    StructField("replied_at", TimestampType()),
])

LINE_ITEM = StructType([
    StructField("sku", StringType()),
    StructField("quantity", LongType()),
    StructField("price", DoubleType()),
])

ORDER_DOC = StructType([
    StructField("order_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("transaction", StructType([
        StructField("amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("payment_method", StringType()),
    ])),
    StructField("line_items", ArrayType(LINE_ITEM)),
    StructField("metadata", StructType([
        StructField("created_at", StringType()),
        StructField("fulfillment_warehouse", StringType()),
    ])),
])

SESSION_ENTRY = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
])

VERTEX = StructType([
    StructField("id", StringType()),
    StructField("label", StringType()),
    StructField("properties", MapType(StringType(), StringType())),
])

EDGE = StructType([
    StructField("src", StringType()),
    StructField("dst", StringType()),
    StructField("type", StringType()),
    StructField("ts", TimestampType()),
])

RISK_REVIEW = StructType([
    StructField("review_id", LongType()),
    StructField("customer_id", StringType()),
    StructField("risk_score", DoubleType()),
    StructField("reviewed_at", TimestampType()),
])

TABLES = {
    "landed_messages": LANDING,
    "feed_records": BROKER_RECORD,
    "structured_history": HISTORY,
    "tx_requests": TX_REQUEST,
    "model_replies": MODEL_REPLY,
    "order_docs": ORDER_DOC,
    "session_entries": SESSION_ENTRY,
    "graph_vertices": VERTEX,
    "graph_edges": EDGE,
    "risk_reviews": RISK_REVIEW,
}
