"""Producer side: envelopes, topic routing and strict checks of generated replies.

The three envelopes, as published on their topics:

* graph:     ``{"payload": {"start": {"id": user}, "end": {"id": merchant_id},
  "properties": {"amount": n}}}``
* document:  ``{"tx_id": t, "user": {"id": user, "country": "US"},
  "merchant": {"name": merchant_name}, "amount": n}``
* key-value: ``{"user_id": user, "merchant_id": id, "amount": n,
  "velocity_flag": "false"}``

Every key is written even when its value is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions import json as J
from feedforge.functions.text import strip_fences
from feedforge.operators.enforce import DOCUMENT, GRAPH, KEYVALUE, parse_once
from feedforge.schemas import (
    DOCUMENT_MODE,
    DOCUMENT_TOPIC,
    GRAPH_MODE,
    GRAPH_TOPIC,
    KEYVALUE_TOPIC,
)

WRITE_NULLS = {"ignoreNullFields": "false"}


def graph_envelope(user: Column, merchant: Column, amount: Column) -> Column:
    return F.to_json(F.struct(F.struct(
        F.struct(user.alias("id")).alias("start"),
        F.struct(merchant.alias("id")).alias("end"),
        F.struct(amount.alias("amount")).alias("properties"),
    ).alias("payload")), WRITE_NULLS)


def document_envelope(tx_id: Column, user: Column, merchant_name: Column, amount: Column) -> Column:
    return F.to_json(F.struct(
        tx_id.alias("tx_id"),
        F.struct(user.alias("id"), F.lit("US").alias("country")).alias("user"),
        F.struct(merchant_name.alias("name")).alias("merchant"),
        amount.alias("amount"),
    ), WRITE_NULLS)


def keyvalue_envelope(user: Column, merchant: Column, amount: Column) -> Column:
    return F.to_json(F.struct(
        user.alias("user_id"), merchant.alias("merchant_id"), amount.alias("amount"),
        F.lit("false").alias("velocity_flag"),
    ), WRITE_NULLS)


def encode_graph(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", graph_envelope(
        F.col("user_id"), F.col("merchant_id"), F.col("amount")).alias("value"))


def encode_document(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", document_envelope(
        F.col("tx_id"), F.col("user_id"), F.col("merchant_name"), F.col("amount")).alias("value"))


def encode_keyvalue(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", keyvalue_envelope(
        F.col("user_id"), F.col("merchant_id"), F.col("amount")).alias("value"))


def shape_of_mode(mode: Column) -> Column:
    """Exact mode labels pick graph or document; anything else is key-value."""
    return (F.when(mode == GRAPH_MODE, F.lit(GRAPH))
            .when(mode == DOCUMENT_MODE, F.lit(DOCUMENT))
            .otherwise(F.lit(KEYVALUE)))


def topic_of_shape(shape: Column) -> Column:
    return (F.when(shape == GRAPH, F.lit(GRAPH_TOPIC))
            .when(shape == DOCUMENT, F.lit(DOCUMENT_TOPIC))
            .otherwise(F.lit(KEYVALUE_TOPIC)))


def route_by_mode(requests: DataFrame) -> DataFrame:
    shape = shape_of_mode(F.col("mode"))
    return requests.select("request_id", shape.alias("shape"), topic_of_shape(shape).alias("topic"))


def encode_routed(requests: DataFrame) -> DataFrame:
    """Requests with an amount, as ``(request_id, topic, value)`` records."""
    shape = shape_of_mode(F.col("mode"))
    user, merchant, amount = F.col("user_id"), F.col("merchant_id"), F.col("amount")
    value = (F.when(shape == GRAPH, graph_envelope(user, merchant, amount))
             .when(shape == DOCUMENT,
                   document_envelope(F.col("tx_id"), user, F.col("merchant_name"), amount))
             .otherwise(keyvalue_envelope(user, merchant, amount)))
    return requests.filter(F.col("amount").isNotNull()).select(
        "request_id", topic_of_shape(shape).alias("topic"), value.alias("value"))


def clean_json_text(replies: DataFrame) -> DataFrame:
    return replies.select("reply_id", strip_fences(F.col("reply_text")).alias("clean_text"))


# Paths each mode requires, in report order.
REQUIRED_PATHS = {
    GRAPH: [("payload", "start", "id"), ("payload", "end", "id"),
            ("payload", "properties", "amount")],
    DOCUMENT: [("tx_id",), ("user", "id"), ("merchant", "name"), ("amount",)],
    KEYVALUE: [("user_id",), ("merchant_id",), ("amount",)],
}
USER_PATH = {GRAPH: ("payload", "start", "id"), DOCUMENT: ("user", "id"), KEYVALUE: ("user_id",)}
AMOUNT_PATH = {GRAPH: ("payload", "properties", "amount"), DOCUMENT: ("amount",),
               KEYVALUE: ("amount",)}


def _by_shape(shape: Column, options: dict) -> Column:
    return (F.when(shape == GRAPH, options[GRAPH])
            .when(shape == DOCUMENT, options[DOCUMENT])
            .otherwise(options[KEYVALUE]))


def validate_replies(replies: DataFrame) -> DataFrame:
    """Strict check of each cleaned reply against its mode's envelope.

    Adds ``shape``, ``status``, ``user``, ``amount``, ``missing`` and the
    parsed reply ``_reply`` (NULL unless it is exactly one JSON object).
    """
    cleaned = replies.withColumn("_clean", strip_fences(F.col("reply_text")))
    parsed = parse_once(cleaned, text="_clean", into="_doc")
    doc = F.col("_doc")
    shape = shape_of_mode(F.col("mode"))
    staged = parsed.select(
        "*", shape.alias("shape"),
        F.when(J.is_object(doc), doc).alias("_reply"),
    ).drop("_doc")
    reply, sh = F.col("_reply"), F.col("shape")

    def missing_for(s: str) -> Column:
        return F.array_compact(F.array(*[
            F.when(J.member(reply, *p).isNull(), F.lit(".".join(p))) for p in REQUIRED_PATHS[s]]))

    checked = staged.select(
        "*",
        F.when(reply.isNotNull(), _by_shape(sh, {s: missing_for(s) for s in REQUIRED_PATHS}))
        .alias("missing"),
        _by_shape(sh, {s: J.member(reply, *USER_PATH[s]) for s in USER_PATH}).alias("_un"),
        _by_shape(sh, {s: J.member(reply, *AMOUNT_PATH[s]) for s in AMOUNT_PATH}).alias("_an"),
    )
    amount = J.amount_value(F.col("_an"), absent=None)
    ok = reply.isNotNull() & (F.size("missing") == 0) & amount.isNotNull()
    return checked.select(
        "*",
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        F.when(ok, J.id_text(F.col("_un"))).alias("user"),
        F.when(ok, amount).alias("amount"),
    ).drop("_un", "_an")


def validate_envelope(replies: DataFrame) -> DataFrame:
    return validate_replies(replies).select("reply_id", "mode", "status", "user", "amount", "missing")


def _json_value(node: Column) -> Column:
    """JSON text of a variant node, or the JSON null literal."""
    return F.coalesce(F.to_json(node), F.lit("null"))


def rebuilt_envelope(shape: Column, reply: Column, amount: Column) -> Column:
    """The envelope rebuilt from a valid reply: ids keep their JSON values,
    the amount becomes a number."""
    amt = amount.cast("string")

    def v(*path: str) -> Column:
        return _json_value(J.member(reply, *path))

    graph = F.concat(F.lit('{"payload":{"start":{"id":'), v("payload", "start", "id"),
                     F.lit('},"end":{"id":'), v("payload", "end", "id"),
                     F.lit('},"properties":{"amount":'), amt, F.lit("}}}"))
    document = F.concat(F.lit('{"tx_id":'), v("tx_id"), F.lit(',"user":{"id":'), v("user", "id"),
                        F.lit(',"country":"US"},"merchant":{"name":'), v("merchant", "name"),
                        F.lit('},"amount":'), amt, F.lit("}"))
    keyvalue = F.concat(F.lit('{"user_id":'), v("user_id"), F.lit(',"merchant_id":'),
                        v("merchant_id"), F.lit(',"amount":'), amt,
                        F.lit(',"velocity_flag":"false"}'))
    return _by_shape(shape, {GRAPH: graph, DOCUMENT: document, KEYVALUE: keyvalue})


def publishable_replies(replies: DataFrame) -> DataFrame:
    """Each reply with status, topic and rebuilt value, or an error with the raw text."""
    checked = validate_replies(replies)
    ok = F.col("status") == "success"
    error = F.concat(
        F.lit("invalid "), F.coalesce(F.col("mode"), F.lit("unknown")), F.lit(" envelope ("),
        F.when(F.col("missing").isNull(), F.lit("not one JSON object"))
        .when(F.size("missing") > 0, F.concat(F.lit("missing "), F.array_join("missing", ", ")))
        .otherwise(F.lit("amount is not a finite number")),
        F.lit("): "), F.col("reply_text"))
    return checked.select(
        "reply_id", "status",
        F.when(ok, topic_of_shape(F.col("shape"))).alias("topic"),
        F.when(ok, rebuilt_envelope(F.col("shape"), F.col("_reply"), F.col("amount"))).alias("value"),
        F.when(~ok, error).alias("error"),
    )
