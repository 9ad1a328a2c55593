"""Active sessions stored as key-value entries ``session:active:<customer>``.

The value is a JSON object whose ``items_in_cart`` is itself a JSON array
encoded as text, so the cart is decoded twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions import json as J
from feedforge.operators.enforce import parse_once

KEY_PREFIX = "session:active:"
SESSION_FIELDS = ["customer_id", "ip_address", "device_id", "current_page"]


def session_key(customer: Column) -> Column:
    return F.concat(F.lit(KEY_PREFIX), customer)


def session_value(customer: Column, ip: Column, device: Column, page: Column,
                  cart: Column) -> Column:
    """Entry value with the cart (an array of strings) encoded as JSON text."""
    return F.to_json(F.struct(
        customer.alias("customer_id"), ip.alias("ip_address"), device.alias("device_id"),
        page.alias("current_page"), F.to_json(cart).alias("items_in_cart")),
        {"ignoreNullFields": "false"})


def _string_field(node: Column) -> Column:
    return F.when(J.kind(node) == "string", F.try_variant_get(node, "$", "string"))


def session_records(entries: DataFrame) -> DataFrame:
    """Typed session rows; fields are NULL when absent or not strings."""
    key = F.col("key")
    customer_key = F.when(key.startswith(KEY_PREFIX), F.substring(key, len(KEY_PREFIX) + 1, 1 << 30))
    parsed = parse_once(entries, text="value", into="_v")
    value_ok = J.is_object(F.col("_v"))
    obj = F.when(value_ok, F.col("_v"))
    staged = parsed.select(
        "key", customer_key.alias("customer_key"), value_ok.alias("value_ok"),
        *[_string_field(J.member(obj, f)).alias(f) for f in SESSION_FIELDS],
        _string_field(J.member(obj, "items_in_cart")).alias("_cart_text"),
    )
    cart_doc = parse_once(staged, text="_cart_text", into="_c")
    items = F.try_variant_get(F.col("_c"), "$", "array<variant>")
    all_strings = F.forall(items, lambda x: J.kind(x) == "string")
    cart = F.when(all_strings, F.try_variant_get(F.col("_c"), "$", "array<string>"))
    return cart_doc.select("key", "customer_key", "value_ok", *SESSION_FIELDS, cart.alias("cart"))


def valid_sessions(records: DataFrame) -> DataFrame:
    return records.filter(F.col("value_ok") & F.col("customer_id").isNotNull())


def encode_sessions(records: DataFrame) -> DataFrame:
    """Typed sessions as store entries, with the cart encoded twice; the inverse of :func:`session_records`."""
    value = session_value(*[F.col(f) for f in SESSION_FIELDS], F.col("cart"))
    return valid_sessions(records).select(
        F.col("key").alias("entry"), session_key(F.col("customer_id")).alias("key"), value.alias("value"))


def identity_edges(records: DataFrame) -> DataFrame:
    """Customer-to-address and customer-to-device edges of valid sessions."""
    s = valid_sessions(records)
    ips = s.filter(F.col("ip_address").isNotNull() & (F.col("ip_address") != "")).select(
        F.col("customer_id").alias("src"), F.col("ip_address").alias("dst"),
        F.lit("ACCESSED_FROM").alias("type"))
    devices = s.filter(F.col("device_id").isNotNull() & (F.col("device_id") != "")).select(
        F.col("customer_id").alias("src"), F.col("device_id").alias("dst"),
        F.lit("REGISTERED_DEVICE").alias("type"))
    return ips.unionByName(devices).distinct()


def identity_vertices(edges: DataFrame) -> DataFrame:
    """Customer, IPAddress and Device vertices: the distinct ends of the edges."""
    customers = edges.select(F.col("src").alias("id"), F.lit("Customer").alias("label"))
    others = edges.select(F.col("dst").alias("id"), F.when(F.col("type") == "ACCESSED_FROM",
                          F.lit("IPAddress")).otherwise(F.lit("Device")).alias("label"))
    return customers.unionByName(others).distinct()


def cart_items(records: DataFrame) -> DataFrame:
    """Per product: sessions whose cart holds it and total occurrences."""
    lines = records.filter(F.col("cart").isNotNull()).select(
        "key", F.explode("cart").alias("sku"))
    per_session = lines.groupBy("sku", "key").agg(F.count(F.lit(1)).alias("_n"))
    return per_session.groupBy("sku").agg(F.count(F.lit(1)).alias("sessions"),
                                          F.sum("_n").alias("units"))


def session_unknown_devices(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Sessions whose device or address the identity graph never linked to the customer."""
    s = valid_sessions(records).select("key", "customer_id", "device_id", "ip_address")
    known = edges.select("src", "dst", "type").distinct()
    dev = known.filter(F.col("type") == "REGISTERED_DEVICE").select(
        F.col("src").alias("customer_id"), F.col("dst").alias("device_id"),
        F.lit(True).alias("device_known"))
    ip = known.filter(F.col("type") == "ACCESSED_FROM").select(
        F.col("src").alias("customer_id"), F.col("dst").alias("ip_address"),
        F.lit(True).alias("ip_known"))
    flagged = (s.join(dev, ["customer_id", "device_id"], "left")
               .join(ip, ["customer_id", "ip_address"], "left")
               .select("key", "customer_id", "device_id", "ip_address",
                       F.coalesce("device_known", F.lit(False)).alias("device_known"),
                       F.coalesce("ip_known", F.lit(False)).alias("ip_known")))
    return flagged.filter(~F.col("device_known") | ~F.col("ip_known"))
