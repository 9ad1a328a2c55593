"""Self-join of documents on the Jaccard similarity of their word n-grams.

The join prunes by global n-gram order and counts by vertical partition:

1. Documents with equal n-gram sets become one set.
2. Any order of n-grams that is the same for all sets allows prefix
   filtering: similar sets share an n-gram among the first few of each.  The
   sets are first cut by hash order to a head about twice that long; similar
   sets then share several n-grams of their heads, so a set whose head has
   too few n-grams in common with any other is done.  What is left, a small part of
   most corpora, is filtered again on whole sets, rarest n-grams first.
3. Sets that share a filtered n-gram form a cluster.  Clusters are cut into
   blocks, and each pair of blocks is one unit of work: the order of the
   n-grams is cut into fragments, the overlaps within each fragment are
   counted separately for all pairs of the two blocks, and the partial counts
   are summed per pair.  Only links that join what was apart leave a task, so
   a large group of near copies never becomes rows of pairs.

All thresholds are exact integers: ``percent`` of the union must be shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm.batches import map_batches
from feedforge.llm.components import connected_components
from feedforge.llm.members import mark_members
from feedforge.llm.words import mix, shingle_sets
from feedforge.session import ship_package, staged

BLOCK = 512
FRAGMENT = 4096


def set_key(grams: np.ndarray) -> int:
    """One 64-bit key for a set, the same for equal sets."""
    if not len(grams):
        return 0
    total = grams.sum(dtype=np.uint64, keepdims=True) * np.uint64(0x9E3779B97F4A7C15)
    crossed = np.bitwise_xor.reduce(mix(grams + np.uint64(len(grams))))
    return int(mix(total ^ crossed).view(np.int64)[0])


def _lists(parts: list[np.ndarray | None]) -> pa.Array:
    """Arrow lists of longs; None becomes null."""
    lengths = [0 if p is None else len(p) for p in parts]
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32),
                       mask=np.array([p is None for p in parts] + [False]))
    values = [p for p in parts if p is not None]
    data = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(offsets, pa.array(data))


def _sets(docs: DataFrame, words: int, spare: int | None) -> DataFrame:
    """(id, key, n, grams) per row of ``docs`` (id, text).

    With ``spare``, the percentage by which similar sets may differ, ``grams``
    is only the head, and null where the task has lately seen the same set.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, sizes, grams = [], [], []
            for full in shingle_sets(batch.column(1), words):
                key = set_key(full)
                keys.append(key)
                sizes.append(len(full))
                if spare is None:
                    grams.append(full)
                elif key in seen or not len(full):
                    grams.append(None)
                else:
                    seen.add(key)
                    grams.append(full[:2 * (spare * len(full) // 100) + 1])
            if len(seen) > 1_000_000:
                seen.clear()
            yield pa.record_batch([batch.column(0), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                                   _lists(grams)], names=["id", "key", "n", "grams"])

    return map_batches(docs, run, f"id {kind}, key long, n long, grams array<long>")


def _shared_prefixes(sets: DataFrame, grams_kept, prefix) -> DataFrame:
    """(key, gram) for the rarest ``prefix(n)`` n-grams of each set that other sets have too.

    ``sets`` has key, n and grams; ``grams_kept(n)`` is the length of grams.
    N-grams no other set has come first in the order, and need no row.
    """
    rows = sets.select("key", "n", F.explode("grams").alias("gram"))
    same = Window.partitionBy("gram")
    shared = rows.withColumn("df", F.count(F.lit(1)).over(same)) \
        .withColumn("alone", F.min("key").over(same) == F.max("key").over(same)) \
        .filter("NOT alone")
    n = F.col("n")
    room = prefix(n) - (grams_kept(n) - F.size("found"))
    return (shared.groupBy("key", "n").agg(F.collect_set(F.struct("df", "gram")).alias("found"))
            .withColumn("room", room.cast("int")).filter("room > 0")
            .select("key", F.explode(F.slice(F.sort_array("found"), F.lit(1), F.col("room"))).alias("_"))
            .select("key", F.col("_.gram").alias("gram")))


def link_blocks(keys: np.ndarray, grams: list[np.ndarray], second: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets of two blocks, or within one, that join what was apart.

    ``second`` marks the sets of the second block (all, within one block).
    """
    m = len(keys)
    sizes = np.array([len(g) for g in grams])
    owner = np.repeat(np.arange(m), sizes)
    values, place, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    useful = count[place] > 1
    order = np.cumsum(count > 1) - 1
    place, owner = order[place[useful]], owner[useful]
    rows = np.arange(m) if second.all() else np.flatnonzero(~second)
    columns = np.arange(m) if second.all() else np.flatnonzero(second)
    overlap = np.zeros((len(rows), len(columns)), np.float32)
    by_place = np.argsort(place, kind="stable")
    place, owner = place[by_place], owner[by_place]
    total = int(count[count > 1].size)
    for first in range(0, total, FRAGMENT):
        a, b = np.searchsorted(place, [first, first + FRAGMENT])
        holds = np.zeros((m, min(FRAGMENT, total - first)), np.float32)
        holds[owner[a:b], place[a:b] - first] = 1
        overlap += holds[rows] @ holds[columns].T
    union = sizes[rows][:, None] + sizes[columns][None, :] - overlap
    left, right = np.nonzero(100 * overlap.astype(np.int64) >= percent * union.astype(np.int64))
    parent = list(range(m))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for x, y in zip(rows[left].tolist(), columns[right].tolist()):
        a, b = root(x), root(y)
        if a != b:
            parent[a] = b
            links.append((int(keys[x]), int(keys[y])))
    return links


def _cluster_links(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between keys of one cluster; every link's ends end up connected."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = (sets.join(clusters.withColumnRenamed("node", "key"), "key").join(sizes, "component")
               .withColumn("block", F.expr("cast(pmod(xxhash64(key), blocks) as int)")))
    # Block i meets block j once, in the unit (min, max).
    units = members.select(
        "component", "block", "key", "grams",
        F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "key", "grams")

    def links(unit: pd.DataFrame) -> pd.DataFrame:
        keys = unit["key"].to_numpy()
        grams = [np.asarray(g, np.int64) for g in unit["grams"]]
        second = (unit["block"] == unit["j"]).to_numpy()
        return pd.DataFrame(link_blocks(keys, grams, second, percent), columns=["a", "b"], dtype="int64")

    ship_package(sets.sparkSession)
    return units.groupBy("component", "i", "j").applyInPandas(links, "a long, b long")


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` and ``component_id``.

    Two documents link when ``percent`` per cent of the union of their
    ``words``-word n-gram sets is shared; ``component_id`` is the smallest id
    reachable by links.  A text with fewer words is one n-gram; a text without
    words (null, empty, blank) links with nothing.  Repeated rows are returned
    each.  A row with a null id links with rows of the same n-gram set only;
    where these have no id either, ``component_id`` is null.
    """
    spare = 100 - percent
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    heads = _sets(texts, words, spare)  # made twice: storing them takes more disk than it saves time
    documents = staged(heads.select("id", "key", "n"))

    def out(n):  # n-grams a similar set may lack
        return F.floor(n * spare / 100)

    fewest = F.floor(F.ceil(F.col("n") * percent / 100) * spare / 100) + 1  # shared by heads of similar sets
    first = _shared_prefixes(heads.filter("grams IS NOT NULL").select("key", "n", "grams"),
                             lambda n: 2 * out(n) + 1, lambda n: 2 * out(n) + 1 - fewest + 1)
    open_keys = staged(first.select("key").distinct())
    chosen = (documents.select("key", "id").join(open_keys, "key", "left_semi")
              .groupBy("key").agg(F.min("id").alias("id")).select("id"))
    # Few other texts are marked too; their keys are not open, or they repeat an open set.
    marked = mark_members(texts, chosen, "id", "chosen").filter("chosen").select("id", "text")
    sets = staged(_sets(marked, words, None)
                  .join(open_keys, "key", "left_semi")
                  .groupBy("key").agg(F.first("n").alias("n"), F.first("grams").alias("grams")))
    prefixes = staged(_shared_prefixes(sets, lambda n: n, lambda n: out(n) + 1))
    hubs = prefixes.groupBy("gram").agg(F.min("key").alias("hub"))
    near = prefixes.join(hubs, "gram").filter("key <> hub").select(F.col("key").alias("a"), F.col("hub").alias("b"))
    links = _cluster_links(sets.select("key", "grams"), connected_components(near), percent)
    linked = connected_components(links)
    members = documents.join(linked.withColumnRenamed("node", "key"), "key", "left") \
        .withColumn("group", F.coalesce("component", "key"))
    least = members.filter("n > 0").groupBy("group").agg(F.min("id").alias("least"))
    return members.join(least, "group", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))
