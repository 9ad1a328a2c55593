"""Near-duplicate embeddings found by descent on a neighbour graph.

Equal vectors count as one with a weight.  Every vector keeps a short list of
its nearest known neighbours.  The first lists come from sorting the vectors
by the sides of random hyperplanes they lie on.  Then neighbours of neighbours
are compared, again and again, as near vectors tend to have near vectors in
common, and each round adds another such order.  Lists that are full of links
are doubled in length.

Links connect vectors to groups.  Neighbours in a vector's own group do not
compete with others for its list, and each other group takes one place there,
so a large group never hides the next one.  Every pair within a group is
compared in blocks at the end; none becomes a row.

After each round an audit compares a sample of vectors with all others.  Only
where the rounds do not find enough of the true links, all vectors of equal
label are compared as a last resort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm.batches import map_batches
from feedforge.session import ship_package, work_dir

BLOCK = 1024
ORDERS = 5  # of the vectors, from which the first lists are taken
REACH = 6


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once and read again.

    Files tell the planner their true size.  A checkpoint keeps the estimate of
    its plan, which multiplies with every join of every round.
    """
    path = f"{work_dir(df.sparkSession, 'vectors')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length from an Arrow list column."""
    if not len(column):
        return np.zeros((0, 1))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _first_links(nodes: DataFrame, seed: int, reach: int) -> DataFrame:
    """(a, b, near) for vectors of ``nodes`` (node, label, vector) at most ``reach`` places apart in one order.

    Vectors are sorted by the sides of random hyperplanes that they lie on, so
    near ones tend to be close together.
    """

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(2))
            planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], 30))
            code = (vectors @ planes > 0) @ (1 << np.arange(30)[::-1])
            yield pa.record_batch([*batch.columns, pa.array(code.astype(np.int64))], names=[*batch.schema.names, "code"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, label, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2))
            for step in range(1, min(reach + 1, len(node))):
                near = np.einsum("ij,ij->i", vectors[:-step], vectors[step:])
                same = label[:-step] == label[step:]
                yield pa.record_batch([pa.array(x[same]) for x in (node[:-step], node[step:], near)],
                                      names=["a", "b", "near"])

    coded = map_batches(nodes.select("node", "label", "vector"), sides, "node long, label long, vector array<double>, code long")
    return map_batches(coded.repartitionByRange("label", "code").sortWithinPartitions("label", "code")
                       .select("node", "label", "vector"), follow, "a long, b long, near double")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after ``links`` (a, b) join them; a component is its least node.

    A node and its former group both take the least group that the node's
    links reach, so the rounds stay few however wide the graph is.
    """
    links = links.union(groups.filter("node <> component"))
    links = _stored(links.union(links.select("b", "a")).distinct())
    while True:
        seen = links.join(groups.toDF("a", "own"), "a").join(groups.toDF("b", "component"), "b").filter("component < own")
        lower = _stored(seen.select(F.explode(F.array("a", "own")).alias("node"), "component")
                        .groupBy("node").agg(F.min("component").alias("component")))
        if lower.isEmpty():
            return groups
        least = groups.union(lower).groupBy("node").agg(F.min("component").alias("component"))
        jump = least.toDF("component", "_to")
        groups = _stored(least.join(jump, "component").select("node", F.col("_to").alias("component")))


def _best(links: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """(node, other, near): each node's ``size`` nearest in its own group, and in as many other groups.

    ``links`` are seen from both ends.  Another group is present by its nearest
    known member.
    """
    ends = links.union(links.select("b", "a", "near")).toDF("node", "other", "near")
    placed = ends.join(groups.select("node", F.col("component").alias("own")), "node") \
        .join(groups.select(F.col("node").alias("other"), "component"), "other")
    inside = F.col("own") == F.col("component")
    nearest = placed.groupBy("node", inside.alias("inside"), "component", F.when(inside, F.col("other")).alias("_member")) \
        .agg(F.max(F.struct("near", "other")).alias("_best"))
    order = Window.partitionBy("node", "inside").orderBy(F.desc("_best"))
    return nearest.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= size) \
        .select("node", "_best.other", "_best.near")


def _neighbours_of_neighbours(nodes: DataFrame, lists: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """Links between the neighbours of each node that are in different groups, the ``size`` nearest for each of them."""
    beside = lists.join(groups.select(F.col("node").alias("other"), "component"), "other") \
        .join(nodes.select(F.col("node").alias("other"), "vector"), "other") \
        .groupBy("node").agg(F.collect_list(F.struct("other", "component", "vector")).alias("near"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.column(0):
                entries = row.values
                ids, group = entries.field("other").to_numpy(), entries.field("component").to_numpy()
                vectors = _matrix(entries.field("vector"))
                near = np.where(group[:, None] == group, -2, vectors @ vectors.T)
                chosen = np.zeros(near.shape, bool)
                np.put_along_axis(chosen, np.argsort(-near, axis=1)[:, :size], True, axis=1)
                left, right = np.nonzero(np.triu(chosen | chosen.T) & (near > -2))
                found.append((ids[left], ids[right], near[left, right]))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b", "near"])

    return map_batches(beside.select("near"), compare, "a long, b long, near double")


def _block_pairs(members: DataFrame, within: str) -> DataFrame:
    """``members`` dealt into blocks, once for each pair (i, j) of blocks of equal ``within`` that has the row's block."""
    sizes = members.groupBy(within).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    return members.join(sizes, within).withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)")) \
        .withColumn("_other", F.explode(F.expr("sequence(0, blocks - 1)"))) \
        .withColumn("i", F.least("block", "_other")).withColumn("j", F.greatest("block", "_other")) \
        .drop("blocks", "_other").groupBy(within, "i", "j")


def _sides(unit: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows of the first block, rows of the second, their cosines); within one block both are all rows."""
    vectors = np.stack(unit["vector"])
    second = (unit["block"] == unit["j"]).to_numpy()
    columns = np.flatnonzero(second)
    rows = columns if second.all() else np.flatnonzero(~second)
    return rows, columns, vectors[rows] @ vectors[columns].T


def _group_counts(nodes: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """(node, near): rows at ``least`` or nearer within each group of ``groups``, a node's own rows included."""

    def count(unit: pd.DataFrame) -> pd.DataFrame:
        rows, columns, cosines = _sides(unit)
        node, weight, near = unit["node"].to_numpy(), unit["weight"].to_numpy(), cosines >= least
        if len(rows) == len(unit):
            np.fill_diagonal(near, True)
            return pd.DataFrame({"node": node, "n": near @ weight})
        return pd.DataFrame({"node": np.concatenate([node[rows], node[columns]]),
                             "n": np.concatenate([near @ weight[columns], weight[rows] @ near])})

    ship_package(nodes.sparkSession)
    members = groups.join(nodes.select("node", "vector", "weight"), "node")
    return _block_pairs(members, "component").applyInPandas(count, "node long, n long") \
        .groupBy("node").agg(F.sum("n").alias("near"))


def joining_links(near: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) pairs of the boolean matrix ``near`` that connect all that its pairs connect."""
    links = []
    row_left, column_left = near.any(1), near.any(0)
    while row_left.any():
        rows = np.array([row_left.argmax()])
        row_left[rows] = False
        while len(rows):
            columns = np.flatnonzero(near[rows].any(0) & column_left)
            column_left[columns] = False
            links += zip(rows[near[np.ix_(rows, columns)].argmax(0)].tolist(), columns.tolist()) if len(columns) else []
            rows = np.flatnonzero(near[:, columns].any(1) & row_left)
            row_left[rows] = False
            links += zip(rows.tolist(), columns[near[np.ix_(rows, columns)].argmax(1)].tolist()) if len(rows) else []
    return links


def all_links(nodes: DataFrame, least: float) -> DataFrame:
    """Links (a, b) from comparing all vectors of equal label; every true link's ends end up connected."""

    def links(unit: pd.DataFrame) -> pd.DataFrame:
        rows, columns, cosines = _sides(unit)
        node, near = unit["node"].to_numpy(), cosines >= least
        if len(rows) == len(unit):
            np.fill_diagonal(near, True)  # a row and a column of one vector belong together
        return pd.DataFrame([(node[rows[r]], node[columns[c]]) for r, c in joining_links(near)],
                            columns=["a", "b"], dtype="int64")

    ship_package(nodes.sparkSession)
    return _block_pairs(nodes.select("label", "node", "vector"), "label") \
        .applyInPandas(links, "a long, b long").filter("a <> b")


def audit_recall(nodes: DataFrame, groups: DataFrame, least: float, queries: int = 400) -> float:
    """Mean share of a vector's true links that lie within its group, for the number of links where it is lowest.

    About ``queries`` vectors of each class of group sizes are compared with
    all vectors, and stand for their class.  Vectors count alike however many
    links they have, and those with about as many links (up to a factor of
    two) are averaged apart from others, so large groups hide nothing.
    """
    sizes = groups.groupBy("component").agg(F.floor(F.log2(F.count(F.lit(1)))).alias("size"))
    sized = groups.join(sizes, "component")
    members = {r["size"]: r["count"] for r in sized.groupBy("size").count().collect()}
    if not members:
        return 1.0
    share = F.create_map(*[F.lit(x) for size, n in members.items() for x in (size, min(1.0, queries / n))])
    drawn = sized.filter(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < share[F.col("size")] * (1 << 30))
    asked = nodes.join(F.broadcast(drawn), "node").select("node", "label", "component", "size", "vector") \
        .toArrow().combine_chunks()
    if not asked.num_rows:
        return 1.0
    ids, labels, own, size = (asked[c].to_numpy() for c in ("node", "label", "component", "size"))
    vectors = _matrix(asked["vector"].combine_chunks())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        for batch in batches:
            node, label, group = (batch.column(i).to_numpy()[:, None] for i in range(3))
            near = (_matrix(batch.column(3)) @ vectors.T >= least) & (label == labels) & (node != ids)
            total += near.sum(0)
            found += (near & (group == own)).sum(0)
        hit = np.flatnonzero(total)
        yield pa.record_batch([pa.array(x) for x in (hit, total[hit], found[hit])], names=["query", "total", "found"])

    counted = map_batches(nodes.join(groups, "node").select("node", "label", "component", "vector"), search,
                          "query long, total long, found long") \
        .groupBy("query").agg(F.sum("total").alias("total"), F.sum("found").alias("found")).toArrow()
    if not counted.num_rows:
        return 1.0
    query, total, found = (counted[c].to_numpy() for c in ("query", "total", "found"))
    _, place, drawn_of = np.unique(size, return_inverse=True, return_counts=True)
    weight = np.array([members[s] for s in size.tolist()])[query] / drawn_of[place][query]
    links = np.log2(total).astype(int)
    return float((np.bincount(links, weight * found / total)[np.unique(links)]
                  / np.bincount(links, weight)[np.unique(links)]).min())


def _full_of_links(lists: DataFrame, groups: DataFrame, size: int, least: float) -> bool:
    """Whether some node has ``size`` links to other groups, so that its list may hide more."""
    own = groups.select("node", F.col("component").alias("own"))
    linked = lists.filter(F.col("near") >= least).join(own, "node").join(
        groups.select(F.col("node").alias("other"), "component"), "other").filter("own <> component")
    return not linked.groupBy("node").count().filter(F.col("count") >= size).isEmpty()


def descend(nodes: DataFrame, least: float, neighbours: int, recall: float, most_rounds: int) -> DataFrame:
    """(node, component): groups of ``nodes`` connected by links of at least ``least``."""
    groups, size = nodes.select("node", F.col("node").alias("component")), neighbours
    known = _first_links(nodes, 0, REACH)
    for seed in range(1, ORDERS):
        known = known.union(_first_links(nodes, seed, REACH))
    lists = _stored(_best(known, groups, size))
    for turn in range(most_rounds):
        known = lists.toDF("a", "b", "near").union(_neighbours_of_neighbours(nodes, lists, groups, size)) \
            .union(_first_links(nodes, ORDERS + turn, REACH))
        if _full_of_links(lists, groups, size, least):
            size *= 2
        lists = _stored(_best(known, groups, size))
        links = lists.filter(F.col("near") >= least).select(F.col("node").alias("a"), F.col("other").alias("b"))
        groups = _joined(groups, links)
        if audit_recall(nodes, groups, least) >= recall:
            return groups
    return _joined(groups, all_links(nodes, least))


def near_duplicates(vectors: DataFrame, least: float = 0.93, neighbours: int = 10, recall: float = 0.97,
                    most_rounds: int = 6, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal labels link at a cosine of ``least`` or more, in double
    precision.  ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks its owner.  Rows whose label or vector is null, whose vector
    is zero or of another length than most, or holds null or non-finite
    components, link with nothing.  Repeated rows are vectors of their own; a
    null id never names a component.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector")) \
        .withColumn("fine", F.expr("coalesce(label IS NOT NULL AND size(vector) > 0 AND forall(vector, "
                                   "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')), false)"))
    common = rows.filter("fine").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    # One-element arrays bind the largest component and the length, which would otherwise be computed for every component.
    unit = """transform(array(array_max(transform(vector, x -> abs(x)))), top -> transform(
        array(aggregate(transform(vector, x -> x / top), 0D, (a, x) -> a + x * x, a -> sqrt(a) * top)),
        length -> transform(vector, x -> x / length))[0])[0]"""
    usable = F.col("fine") & (F.size("vector") == (common["n"] if common else 0)) & F.expr("exists(vector, x -> x <> 0)")
    # `node` is the same for equal labels and vectors, and null where nothing can link.
    rows = rows.select("id", "label", F.when(usable, F.expr(unit)).alias("vector")) \
        .withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector")))
    nodes = _stored(rows.filter("node IS NOT NULL").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("weight"),
        F.min("id").alias("id")))

    groups = descend(nodes, least, neighbours, recall, most_rounds)
    several = groups.join(groups.filter("node <> component").select("component").distinct(), "component", "left_semi")
    least_id = groups.join(nodes.select("node", "id"), "node").groupBy("component").agg(F.min("id").alias("component_id"))
    found = groups.join(least_id, "component").join(nodes.select("node", "weight"), "node") \
        .join(_group_counts(nodes, several, least), "node", "left") \
        .select("node", "component_id", (F.coalesce("near", "weight") - 1).alias("n_links"))
    return rows.select("id", "node").join(found, "node", "left") \
        .withColumn("component_id", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))) \
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
