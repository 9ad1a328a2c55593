"""Schema enforcement: three JSON envelope shapes in, one record shape out.

Rules, first match wins:

* graph when the topic is the graph topic or the root has ``payload``;
  ``inner`` is the ``payload`` object when present, else the root; user,
  merchant and amount are ``inner.start.id``, ``inner.end.id`` and
  ``inner.properties.amount``;
* document when the topic is the document topic or the root has ``tx_id``;
  ``user.id`` else ``user_id``, ``merchant.name`` else ``merchant_id``,
  ``amount``;
* key-value otherwise: ``user_id``, ``merchant_id``, ``amount``.

A key holding JSON null is present.  A container the chosen shape reads that
is null or not an object rejects the row; an absent one counts as empty.  Ids
default to ``Unknown`` (absent) and ``None`` (JSON null); the amount defaults
to 0.0 when absent and must otherwise convert to a finite number.

The payload is parsed once per row.  The parse sits inside a generator
(``inline`` over a one-element array) so that filters on the extracted
fields cannot be pushed beneath it and copy the parse; the classified
columns leave through a second such generator, so a filter on them is
evaluated on the finished values instead of re-deriving them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions import json as J
from feedforge.operators.fingerprint import fingerprint
from feedforge.schemas import DOCUMENT_TOPIC, GRAPH_TOPIC

GRAPH = "graph"
DOCUMENT = "document"
KEYVALUE = "keyvalue"

# Rejection categories, in the order they are tested.
NULL_PAYLOAD = "null_payload"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
BAD_CONTAINER = "bad_container"
BAD_AMOUNT = "bad_amount"

DOC = "_doc"

# Keys read from the root object, and from the graph's inner object.
ROOT_FIELDS = ("struct<payload:variant,tx_id:variant,user:variant,merchant:variant,"
               "user_id:variant,merchant_id:variant,amount:variant>")
GRAPH_FIELDS = "struct<start:variant,end:variant,properties:variant>"


def parse_once(df: DataFrame, text: str = "raw_payload", into: str = DOC) -> DataFrame:
    """Add ``into``: the VARIANT of ``text`` when it is exactly one JSON value."""
    payload = F.col(text)
    staged = df.select(
        "*",
        F.inline(F.array(F.struct(
            J.wrapped_parse(payload).alias("_wrapped"),
            J.closes_cleanly(payload).alias("_closed"),
        ))),
    )
    return staged.withColumn(into, J.single_value(F.col("_wrapped"), F.col("_closed"))) \
                 .drop("_wrapped", "_closed")


def _ok_container(node: Column) -> Column:
    return node.isNull() | J.is_object(node)


def shape_of(root: Column, topic: Column) -> Column:
    return (
        F.when((topic == GRAPH_TOPIC) | J.member(root, "payload").isNotNull(), F.lit(GRAPH))
        .when((topic == DOCUMENT_TOPIC) | J.member(root, "tx_id").isNotNull(), F.lit(DOCUMENT))
        .otherwise(F.lit(KEYVALUE))
    )


def classify(parsed: DataFrame, doc: str = DOC, topic: str = "source_topic",
             text: str = "raw_payload") -> DataFrame:
    """Add ``shape``, ``user_id``, ``merchant_id``, ``amount`` and
    ``reject_reason`` (NULL for accepted rows) to rows that went through
    :func:`parse_once`.  Drops the parsed document.

    Work is staged so that each variant node and its JSON type is computed
    once per row; the optimizer keeps the stages apart because their
    expressions are not cheap to repeat.
    """
    root = F.col(doc)
    c = F.col
    # One cast per level reads every key the rules need; absent keys give
    # SQL NULL, JSON null gives a variant null, and a non-object gives a NULL
    # struct.  Field names match case-sensitively.
    top = F.try_variant_get(root, "$", ROOT_FIELDS)
    s1 = parsed.select(
        "*",
        top.isNotNull().alias("_is_obj"),
        top["payload"].alias("_payload"),
        top["tx_id"].isNotNull().alias("_has_tx"),
        top["user"].alias("_user_c"), top["merchant"].alias("_merchant_c"),
        top["user_id"].alias("_flat_user"), top["merchant_id"].alias("_flat_merchant"),
        top["amount"].alias("_flat_amount"),
    )
    shape = (
        F.when(~c("_is_obj"), F.lit(None).cast("string"))
        .when((c(topic) == GRAPH_TOPIC) | c("_payload").isNotNull(), F.lit(GRAPH))
        .when((c(topic) == DOCUMENT_TOPIC) | c("_has_tx"), F.lit(DOCUMENT))
        .otherwise(F.lit(KEYVALUE))
    )
    s2 = s1.select("*", shape.alias("shape"))
    graph, document = c("shape") == GRAPH, c("shape") == DOCUMENT
    inner = F.coalesce(c("_payload"), root)
    s3 = s2.select(
        "*",
        F.when(graph, F.try_variant_get(inner, "$", GRAPH_FIELDS)).alias("_inner"),
        F.when(graph, c("_payload").isNull() | J.is_object(c("_payload"))).alias("_inner_ok"),
    ).select(
        "*",
        c("_inner")["start"].alias("_start"), c("_inner")["end"].alias("_end"),
        c("_inner")["properties"].alias("_props"),
        F.when(document, c("_user_c")).alias("_user"),
        F.when(document, c("_merchant_c")).alias("_merchant"),
    )
    containers_ok = (
        F.when(graph, c("_inner_ok") & _ok_container(c("_start"))
               & _ok_container(c("_end")) & _ok_container(c("_props")))
        .when(document, _ok_container(c("_user")) & _ok_container(c("_merchant")))
        .otherwise(F.lit(True))
    )
    user_node = (
        F.when(graph, J.member(c("_start"), "id"))
        .when(document, F.coalesce(J.member(c("_user"), "id"), c("_flat_user")))
        .otherwise(c("_flat_user"))
    )
    merchant_node = (
        F.when(graph, J.member(c("_end"), "id"))
        .when(document, F.coalesce(J.member(c("_merchant"), "name"), c("_flat_merchant")))
        .otherwise(c("_flat_merchant"))
    )
    amount_node = F.when(graph, J.member(c("_props"), "amount")).otherwise(c("_flat_amount"))
    s4 = s3.select(
        "*",
        containers_ok.alias("_containers_ok"),
        user_node.alias("_un"), merchant_node.alias("_mn"), amount_node.alias("_an"),
    )
    s5 = s4.select("*", J.kind(c("_un")).alias("_uk"), J.kind(c("_mn")).alias("_mk"),
                   J.kind(c("_an")).alias("_ak"))
    s6 = s5.select(
        "*",
        J.id_text(c("_un"), c("_uk")).alias("_user_id"),
        J.id_text(c("_mn"), c("_mk")).alias("_merchant_id"),
        J.amount_value(c("_an"), node_kind=c("_ak"), check_finite=False).alias("_amount_raw"),
    )
    s6 = s6.select("*", J.finite_or_null(c("_amount_raw")).alias("_amount"))
    reason = (
        F.when(c(text).isNull(), F.lit(NULL_PAYLOAD))
        .when(root.isNull(), F.lit(INVALID_JSON))
        .when(~c("_is_obj"), F.lit(NOT_OBJECT))
        .when(~c("_containers_ok"), F.lit(BAD_CONTAINER))
        .when(c("_amount").isNull(), F.lit(BAD_AMOUNT))
    )
    s7 = s6.select("*", reason.alias("reject_reason"))
    ok = c("reject_reason").isNull()
    helpers = ["_is_obj", "_payload", "_has_tx", "_user_c", "_merchant_c", "_flat_user",
               "_flat_merchant", "_flat_amount", "_inner", "_inner_ok",
               "_start", "_end", "_props", "_user",
               "_merchant", "_containers_ok", "_un", "_mn", "_an", "_uk", "_mk", "_ak",
               "_user_id", "_merchant_id", "_amount_raw", "_amount", doc]
    keep = [x for x in parsed.columns if x not in (doc, "shape", "user_id", "merchant_id",
                                                  "amount", "reject_reason")]
    keep = [x for x in keep if x not in helpers]
    return s7.select(
        *keep,
        F.inline(F.array(F.struct(
            c("shape").alias("shape"),
            F.when(ok, c("_user_id")).alias("user_id"),
            F.when(ok, c("_merchant_id")).alias("merchant_id"),
            F.when(ok, c("_amount")).alias("amount"),
            c("reject_reason").alias("reject_reason"),
        ))),
    )


def enforce(landing: DataFrame) -> DataFrame:
    """Every landed row with its shape, extracted fields and reject reason."""
    return classify(parse_once(landing))


def accepted(enforced: DataFrame) -> DataFrame:
    return enforced.filter(F.col("reject_reason").isNull())


def rejected(enforced: DataFrame) -> DataFrame:
    return enforced.filter(F.col("reject_reason").isNotNull())


def run_time() -> Column:
    """One curation run time, in whole seconds."""
    return F.date_trunc("second", F.current_timestamp())


def enforce_schema(landing: DataFrame, structured_at: Column | None = None) -> DataFrame:
    """Accepted rows as the five history columns."""
    stamp = structured_at if structured_at is not None else run_time()
    return (
        accepted(enforce(landing.withColumn("raw_ref_id", fingerprint())))
        .select("raw_ref_id", "user_id", "merchant_id", "amount",
                stamp.cast("timestamp").alias("structured_at"))
    )


def reject_corrupt(landing: DataFrame) -> DataFrame:
    """Rejected rows, each with the reason, payload unchanged."""
    return (
        rejected(enforce(landing.withColumn("raw_ref_id", fingerprint())))
        .select("raw_ref_id", "source_topic", "source_partition", "source_offset",
                "raw_payload", "reject_reason")
    )


def parse_payload(landing: DataFrame) -> DataFrame:
    """Whether each payload is one JSON value, its root type and top-level keys."""
    parsed = parse_once(landing.withColumn("raw_ref_id", fingerprint()))
    root = F.col(DOC)
    keys = F.map_keys(F.try_variant_get(root, "$", "map<string,variant>"))
    return parsed.select(
        "raw_ref_id",
        root.isNotNull().alias("parsed"),
        J.kind(root).alias("root_type"),
        F.when(J.is_object(root), F.array_sort(keys)).alias("root_keys"),
    )


def detect_shape(landing: DataFrame) -> DataFrame:
    """Shape of each landed row whose payload is one JSON object."""
    parsed = parse_once(landing.withColumn("raw_ref_id", fingerprint()))
    root = F.col(DOC)
    return (
        parsed.filter(J.is_object(root))
        .select("raw_ref_id", "source_topic", shape_of(root, F.col("source_topic")).alias("shape"))
    )


def extract_shape(landing: DataFrame, shape: str) -> DataFrame:
    """Accepted rows of one shape with their extracted fields."""
    return (
        accepted(enforce(landing.withColumn("raw_ref_id", fingerprint())))
        .filter(F.col("shape") == shape)
        .select("raw_ref_id", "user_id", "merchant_id", "amount")
    )
