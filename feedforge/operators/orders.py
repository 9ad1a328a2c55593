"""Order documents: nested orders with arrays of line items, flattened and back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.functions.money import cents

ORDER_COLUMNS = ["order_id", "customer_id", "line_no", "sku", "quantity", "price",
                 "stated_amount", "currency", "payment_method", "created_at", "warehouse"]


def order_documents(orders: DataFrame) -> DataFrame:
    """One row per line item in array order; orders without lines keep one row."""
    flat = orders.select("*", F.posexplode_outer("line_items").alias("_pos", "_line"))
    return flat.select(
        "order_id", "customer_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_line.sku").alias("sku"), F.col("_line.quantity").alias("quantity"),
        F.col("_line.price").alias("price"),
        F.col("transaction.amount").alias("stated_amount"),
        F.col("transaction.currency").alias("currency"),
        F.col("transaction.payment_method").alias("payment_method"),
        F.col("metadata.created_at").alias("created_at"),
        F.col("metadata.fulfillment_warehouse").alias("warehouse"),
    )


def order_nesting(lines: DataFrame) -> DataFrame:
    """Flat order lines back into documents with lines ordered by ``line_no``."""
    item = F.struct(F.col("line_no"), F.struct("sku", "quantity", "price").alias("item"))
    nested = lines.groupBy("order_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.first(F.struct(F.col("stated_amount").alias("amount"), "currency", "payment_method"))
        .alias("transaction"),
        F.first(F.struct("created_at", F.col("warehouse").alias("fulfillment_warehouse")))
        .alias("metadata"),
        F.array_sort(F.collect_list(F.when(F.col("line_no").isNotNull(), item))).alias("_items"),
    )
    return nested.select("order_id", "customer_id", "transaction",
                         F.transform("_items", lambda x: x["item"]).alias("line_items"), "metadata")


def order_total_mismatch(orders: DataFrame) -> DataFrame:
    """Orders whose stated amount differs from the exact total of their lines."""
    items = F.col("line_items")
    complete = F.forall(items, lambda x: x.isNotNull() & x["quantity"].isNotNull()
                        & x["price"].isNotNull())
    eligible = orders.filter(F.col("transaction.amount").isNotNull() & (F.size(items) > 0)
                             & complete)
    line_total = F.aggregate(
        items, F.lit(0).cast("decimal(38,2)"),
        lambda acc, x: (acc + x["quantity"].cast("decimal(20,0)") * cents(x["price"]))
        .cast("decimal(38,2)"))
    stated = cents(F.col("transaction.amount"))
    out = eligible.select("order_id", "customer_id", stated.alias("stated"),
                          line_total.alias("line_total"), F.size(items).cast("int").alias("lines"))
    return out.filter(F.col("stated") != F.col("line_total")).select(
        "order_id", "customer_id", "stated", "line_total",
        (F.col("stated") - F.col("line_total")).cast("decimal(38,2)").alias("difference"), "lines")


def warehouse_sku_volume(orders: DataFrame) -> DataFrame:
    lines = orders.select("order_id", F.col("metadata.fulfillment_warehouse").alias("warehouse"),
                          F.explode("line_items").alias("_l")).filter(F.col("_l").isNotNull())
    revenue = (F.col("_l.quantity").cast("decimal(20,0)") * cents(F.col("_l.price"))) \
        .cast("decimal(38,2)")
    per_order = lines.groupBy("warehouse", F.col("_l.sku").alias("sku"), "order_id").agg(
        F.sum("_l.quantity").alias("_units"), F.sum(revenue).alias("_rev"))
    return per_order.groupBy("warehouse", "sku").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def order_payment_totals(orders: DataFrame) -> DataFrame:
    amount = F.col("transaction.amount")
    return orders.groupBy(F.col("transaction.currency").alias("currency"),
                          F.col("transaction.payment_method").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(cents(amount)), F.lit(0)).cast("decimal(38,2)").alias("amount_total"),
        F.count_if(amount.isNull()).alias("without_amount"))


def sku_pairs(orders: DataFrame, min_orders: int = 5) -> DataFrame:
    """SKU pairs bought together in at least ``min_orders`` orders.

    A pair can only reach the threshold if both SKUs do, so SKUs in fewer
    orders are dropped before pairs are formed; pairs are then built within
    each order only.
    """
    skus = orders.select("order_id", F.explode("line_items.sku").alias("sku")) \
        .filter(F.col("sku").isNotNull()).distinct()
    frequent = skus.groupBy("sku").agg(F.count(F.lit(1)).alias("_n")) \
        .filter(F.col("_n") >= min_orders).select("sku")
    kept = skus.join(frequent, "sku", "left_semi")
    a = kept.select("order_id", F.col("sku").alias("sku_a"))
    b = kept.select("order_id", F.col("sku").alias("sku_b"))
    pairs = a.join(b, "order_id").filter(F.col("sku_a") < F.col("sku_b"))
    return pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders")) \
        .filter(F.col("orders") >= min_orders)
