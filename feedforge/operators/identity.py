"""The identity graph: customers linked through shared addresses and devices.

Identifiers reached by more than ``max_customers`` distinct customers (public
hot spots, carrier gateways) are ignored when linking, which also bounds the
pairs any one identifier can produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.functions.json import NUMERIC_TEXT
from feedforge.functions.money import sum_cents
from feedforge.session import ensure_checkpoint_dir

MAX_CUSTOMERS = 50
ACCESSED_FROM = "ACCESSED_FROM"
REGISTERED_DEVICE = "REGISTERED_DEVICE"
BURST_SECONDS = 600


def risk_scores(vertices: DataFrame) -> DataFrame:
    """Customer vertices with ``risk_score`` as a number (NULL when missing or invalid)."""
    text = F.col("properties").getItem("risk_score")
    value = F.when(F.regexp_like(text, F.lit(NUMERIC_TEXT)),
                   F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double"))
    finite = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return vertices.filter(F.col("label") == "Customer").select(
        F.col("id").alias("customer_id"), finite.alias("risk_score"))


def usable_links(edges: DataFrame, max_customers: int = MAX_CUSTOMERS) -> DataFrame:
    """Distinct (customer, identifier, type) links of identifiers that are not too busy."""
    links = edges.select("src", "dst", "type").distinct()
    busy = links.groupBy("dst", "type").agg(F.count(F.lit(1)).alias("_customers"))
    keep = busy.filter(F.col("_customers") <= max_customers).select("dst", "type")
    return links.join(keep, ["dst", "type"], "left_semi")


def shared_identifier_links(edges: DataFrame, vertices: DataFrame,
                            max_customers: int = MAX_CUSTOMERS) -> DataFrame:
    links = usable_links(edges, max_customers)
    a = links.select(F.col("src").alias("customer_a"), "dst", "type")
    b = links.select(F.col("src").alias("customer_b"), "dst", "type")
    pairs = a.join(b, ["dst", "type"]).filter(F.col("customer_a") < F.col("customer_b"))
    counted = pairs.groupBy("customer_a", "customer_b").agg(
        F.count_if(F.col("type") == ACCESSED_FROM).alias("shared_ips"),
        F.count_if(F.col("type") == REGISTERED_DEVICE).alias("shared_devices"))
    risk = risk_scores(vertices)
    ra = risk.select(F.col("customer_id").alias("customer_a"), F.col("risk_score").alias("risk_a"))
    rb = risk.select(F.col("customer_id").alias("customer_b"), F.col("risk_score").alias("risk_b"))
    return counted.join(ra, "customer_a", "left").join(rb, "customer_b", "left").select(
        "customer_a", "customer_b", "shared_ips", "shared_devices", "risk_a", "risk_b")


def identifier_fanout(edges: DataFrame) -> DataFrame:
    per_customer = edges.groupBy("dst", "type", "src").agg(
        F.count(F.lit(1)).alias("_edges"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    return per_customer.groupBy("dst", "type").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_edges").alias("edges"),
        F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"))


def shared_ip_bursts(edges: DataFrame, seconds: int = BURST_SECONDS,
                     max_customers: int = MAX_CUSTOMERS) -> DataFrame:
    """Different customers accessing one address within ``seconds`` of each other.

    Accesses are bucketed by time; each access meets only the accesses of its
    own and the neighbouring buckets, never every access of the address.
    """
    access = edges.filter((F.col("type") == ACCESSED_FROM) & F.col("ts").isNotNull()) \
        .select("src", "dst", "ts").distinct()
    quiet = usable_links(access.withColumn("type", F.lit(ACCESSED_FROM)), max_customers) \
        .select("dst").distinct()
    access = access.join(quiet, "dst", "left_semi") \
        .withColumn("_t", F.unix_micros("ts")) \
        .withColumn("_b", F.floor(F.col("_t") / F.lit(seconds * 1_000_000)))
    a = access.select(F.col("src").alias("customer_a"), "dst", F.col("_t").alias("_ta"),
                      F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1)).alias("_b"))
    b = access.select(F.col("src").alias("customer_b"), "dst", F.col("_t").alias("_tb"), "_b")
    gap = F.abs(F.col("_ta") - F.col("_tb"))
    near = a.join(b, ["dst", "_b"]).filter(
        (F.col("customer_a") < F.col("customer_b")) & (gap <= seconds * 1_000_000))
    return near.groupBy("customer_a", "customer_b", F.col("dst").alias("address")).agg(
        F.count(F.lit(1)).alias("pairs"),
        (F.min(gap) / F.lit(1_000_000.0)).alias("min_gap_seconds"))


def identity_clusters(edges: DataFrame, vertices: DataFrame,
                      max_customers: int = MAX_CUSTOMERS) -> DataFrame:
    """Connected components of customers linked by shared identifiers.

    Minimum-label propagation over the customer-identifier graph: every
    round, each identifier takes the smallest label of its customers, each
    customer the smallest label offered, and then the label of its label
    (a jump that shortens long chains, so rounds grow with the logarithm of
    a cluster's diameter rather than the diameter).  Rounds run until no
    label changes; each round's labels are a reliable checkpoint, so a lost
    executor recomputes one round, not the whole history.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = usable_links(edges, max_customers).select(
        F.col("src").alias("customer_id"), F.concat_ws("\u0001", "type", "dst").alias("ident"))
    customers = (vertices.filter(F.col("label") == "Customer").select(F.col("id").alias("customer_id"))
                 .unionByName(edges.select(F.col("src").alias("customer_id"))).distinct())
    labels = customers.withColumn("cluster_id", F.col("customer_id")).checkpoint()
    links = links.checkpoint()
    while True:
        ident_label = links.join(labels, "customer_id").groupBy("ident").agg(
            F.min("cluster_id").alias("_l"))
        offered = links.join(ident_label, "ident").groupBy("customer_id").agg(
            F.min("_l").alias("_offer"))
        stepped = labels.join(offered, "customer_id", "left").select(
            "customer_id", F.least("cluster_id", F.coalesce("_offer", "cluster_id")).alias("_new"),
            F.col("cluster_id").alias("_old"))
        hop = stepped.select(F.col("customer_id").alias("_new"), F.col("_new").alias("_hop"))
        updated = stepped.join(hop, "_new", "left").select(
            "customer_id", F.least("_new", F.coalesce("_hop", "_new")).alias("cluster_id"), "_old"
        ).checkpoint()
        changed = updated.filter(F.col("cluster_id") != F.col("_old")).limit(1).count()
        labels = updated.drop("_old")
        if changed == 0:
            break
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


def cluster_risk(clusters: DataFrame, vertices: DataFrame, high: float = 0.8) -> DataFrame:
    risk = risk_scores(vertices)
    scored = clusters.join(risk, "customer_id", "left")
    return scored.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("risk_score").alias("scored"),
        F.max("risk_score").alias("max_risk"),
        F.avg("risk_score").alias("mean_risk"),
        F.count_if(F.col("risk_score") >= high).alias("high_risk"),
    ).filter(F.col("customers") >= 2)


def customer_activity_profile(history: DataFrame, vertices: DataFrame) -> DataFrame:
    """Each Customer vertex with its curated spending and risk score."""
    per_merchant = history.groupBy("user_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("_n"), sum_cents(F.col("amount")).alias("_t"))
    spend = per_merchant.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.sum("_n").alias("tx_count"), F.sum("_t").cast("decimal(38,2)").alias("total_amount"),
        F.count(F.lit(1)).alias("merchants"))
    return risk_scores(vertices).join(spend, "customer_id", "left").select(
        "customer_id", "risk_score",
        F.coalesce("tx_count", F.lit(0)).cast("bigint").alias("tx_count"),
        F.coalesce("total_amount", F.lit(0).cast("decimal(38,2)")).alias("total_amount"),
        F.coalesce("merchants", F.lit(0)).cast("bigint").alias("merchants"))


def seen_with(links: DataFrame, risk: DataFrame) -> DataFrame:
    """Per identifier: its customers, and the two of highest risk.

    ``links`` has distinct (``customer_id``, ``identifier``).  Two are enough to
    know the highest risk among all but any one customer, so no pairs of
    customers are formed.  Each task keeps its own two before the shuffle.
    """
    counts = links.groupBy("identifier").agg(F.count(F.lit(1)).alias("customers"))
    by_risk = Window.partitionBy("identifier").orderBy(F.col("risk_score").desc(), "customer_id")
    top = (links.join(risk.filter("risk_score IS NOT NULL"), "customer_id")
           .withColumn("place", F.row_number().over(by_risk)).filter("place <= 2")
           .groupBy("identifier").agg(
               F.max(F.when(F.col("place") == 1, F.col("customer_id"))).alias("riskiest"),
               F.max("risk_score").alias("max_risk"),
               F.max(F.when(F.col("place") == 2, F.col("risk_score"))).alias("next_risk")))
    return counts.join(top, "identifier", "left")


def session_guardrail(sessions: DataFrame, edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Every valid session with the customer's own risk and that of others seen on its address and device.

    The session's own customer never counts among the others.  A missing
    address or device, or one that nobody else used, gives 0 and no risk.
    """
    risk = risk_scores(vertices)
    out = sessions.join(risk.withColumnRenamed("risk_score", "own_risk"), "customer_id", "left")
    found = []
    for kind, field, prefix in ((ACCESSED_FROM, "ip_address", "ip"), (REGISTERED_DEVICE, "device_id", "device")):
        links = edges.filter(F.col("type") == kind).select(
            F.col("src").alias("customer_id"), F.col("dst").alias("identifier")).distinct()
        own = links.select("customer_id", F.col("identifier").alias(field), F.lit(1).alias("_own"))
        others = seen_with(links, risk).withColumnRenamed("identifier", field)
        own_is_top = F.col("riskiest") == F.col("customer_id")
        count = F.coalesce("customers", F.lit(0)) - F.coalesce("_own", F.lit(0))
        out = (out.join(own, ["customer_id", field], "left").join(others, field, "left")
               .withColumn(f"{prefix}_customers", count.cast("bigint"))
               .withColumn(f"{prefix}_max_risk",
                           F.when(own_is_top, F.col("next_risk")).otherwise(F.col("max_risk")))
               .drop("_own", "customers", "riskiest", "max_risk", "next_risk"))
        found += [f"{prefix}_customers", f"{prefix}_max_risk"]
    return out.select("key", "customer_id", "current_page", "own_risk", *found)


def missing_edges(found: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges of ``found`` that the stored graph lacks, without a time."""
    return found.join(edges, ["src", "dst", "type"], "left_anti").select(
        "src", "dst", "type", F.lit(None).cast("timestamp").alias("ts"))


def missing_vertices(found: DataFrame, vertices: DataFrame) -> DataFrame:
    """Vertices (``id``, ``label``) of ``found`` that the stored graph lacks, with their first properties."""
    name = (F.when(F.col("label") == "IPAddress", "address").when(F.col("label") == "Device", "hardware_id"))
    none = F.expr("CAST(map() AS MAP<STRING, STRING>)")
    return found.join(vertices, ["id", "label"], "left_anti").select(
        "id", "label", F.when(name.isNull(), none).otherwise(F.create_map(name, "id")).alias("properties"))


def link_counts(edges: DataFrame) -> DataFrame:
    """Per vertex id, the distinct edges that begin or end there."""
    return (edges.select("src", "dst", "type").distinct()
            .select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("links")))
