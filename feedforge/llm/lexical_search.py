"""Ranked lexical search: the documents that share the weightiest terms with a query, exactly.

A document's score is the inner product of its term vector, whose entries
level off as a term repeats and shrink with the document's length, with the
weights of the query's terms.  All arithmetic on scores is in integers.

Each task keeps its documents in sparse ball trees.  A node has the centroid
and the radius of its documents, so the inner product with the centroid plus
the radius times the query's length bounds every score below it.  Nodes are
opened best bound first, and a search ends when no bound reaches the scores
found already.  Bounds are rounded up by more than floating point can err.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm.batches import map_batches
from feedforge.session import staged

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_terms = re.compile(rb"[0-9a-z\x80-\xff]+").findall
_gap = re.compile(rb"[^0-9a-z\x80-\xff]").search
SLICE = 1 << 20
LEAF = 128
TREE = 16_384  # documents in one tree
QUERIES = 1_000  # queries that one pass over the documents serves


def term_slices(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, A-Z as a-z, a bounded stretch at a time."""
    data = (text or "").encode().lower()  # of bytes, only A-Z change
    start = 0
    while start < len(data):
        gap = _gap(data, start + SLICE) if len(data) - start > SLICE else None
        end = gap.start() if gap else len(data)
        yield _terms(data, start, end)
        start = end


def term_vectors(docs: DataFrame, terms: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """(``doc_id``, ``size``, ``terms``, ``tf``): all terms counted, those in ``terms`` by their place there."""
    shared = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = shared.value
        for batch in batches:
            sizes, held = [], []
            for text in batch.column(1).to_pylist():
                size, counts = 0, Counter()
                for found in term_slices(text):
                    size += len(found)
                    counts.update(filter(place.__contains__, found))
                sizes.append(size)
                held.append(counts)
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array([[place[t] for t in c] for c in held], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in held], pa.list_(pa.int64()))],
                names=["doc_id", "size", "terms", "tf"])

    rows = docs.select(id_col, text_col)
    return map_batches(rows, count,
                       f"doc_id {rows.schema[0].dataType.simpleString()}, size long, terms array<int>, tf array<long>")


def term_weights(vectors: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """(documents with terms, all their terms, weight of each query term) over the whole corpus."""
    total = vectors.agg(F.count_if(F.col("size") > 0).alias("n"), F.sum("size").alias("length")).first()
    holding = np.zeros(terms, np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = [math.floor(1000 * math.log((2 * total["n"] + 2) / (2 * int(df) + 1))) for df in holding]
    return total["n"], total["length"] or 0, np.array(weights, np.int64)


@dataclass
class Rows:
    """Sparse integer vectors: row ``i`` has ``values`` at ``terms`` from ``borders[i]`` to ``borders[i + 1]``."""

    ids: np.ndarray
    borders: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "Rows":
        lengths = np.diff(self.borders)[rows]
        borders = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(borders[-1]) + np.repeat(self.borders[rows] - borders[:-1], lengths)
        return Rows(self.ids[rows], borders, self.terms[at], self.values[at])

    def dot(self, vector: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
        """Inner products of the rows from ``first`` to ``last`` with a dense vector; no row may be empty."""
        borders = self.borders[first:None if last is None else last + 1]
        part = slice(borders[0], borders[-1])
        return np.add.reduceat(self.values[part] * vector[self.terms[part]], borders[:-1] - borders[0])


class BallTree:
    """Documents with at least one query term, halved along their widest direction down to small leaves."""

    def __init__(self, rows: Rows, terms: int):
        self.terms = terms
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        centres, radii = [], []
        order = np.arange(len(rows.ids))
        waiting = [(0, len(order), -1)]
        while waiting:
            first, last, parent = waiting.pop()
            part = rows.take(order[first:last])
            centre = np.bincount(part.terms, part.values, minlength=terms) / (last - first)
            away = self._squared_distances(part, centre)
            node = len(self.spans)
            self.spans.append((first, last))
            self.children.append(None)
            centres.append(centre)
            radii.append(math.sqrt(away.max()))
            if parent >= 0:
                self.children[parent] = (*(self.children[parent] or ()), node)
            if last - first > LEAF and away.max() > 0:
                one = self._dense(part, int(away.argmax()))
                other = self._dense(part, int(self._squared_distances(part, one).argmax()))
                order[first:last] = order[first:last][np.argsort(part.dot(other - one), kind="stable")]
                middle = (first + last) // 2
                waiting += [(first, middle, node), (middle, last, node)]
        self.rows = rows.take(order)
        self.centres, self.radii = np.array(centres), np.array(radii)

    def _dense(self, rows: Rows, row: int) -> np.ndarray:
        part = slice(rows.borders[row], rows.borders[row + 1])
        return np.bincount(rows.terms[part], rows.values[part], minlength=self.terms)

    @staticmethod
    def _squared_distances(rows: Rows, point: np.ndarray) -> np.ndarray:
        norms = np.add.reduceat(rows.values.astype(float) ** 2, rows.borders[:-1])
        # Rounding may take a little off a distance; a billionth of what was added up is more than that.
        size = norms + point @ point
        return np.maximum(norms - 2 * rows.dot(point) + point @ point, 0) + 1e-9 * size

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No document below a node (column) scores more than this with a query (line)."""
        lengths = np.linalg.norm(queries, axis=1)[:, None]
        reach = self.radii + 1e-9 * (self.radii + np.linalg.norm(self.centres, axis=1))
        return queries @ self.centres.T + lengths * reach + 1

    def search(self, query: np.ndarray, bounds: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Improve ``best``, a heap of the ``k`` best (score, -id), with this tree's documents."""
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(best) == k and -bound < best[0][0]:
                return
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            first, last = self.spans[node]
            scores = self.rows.dot(query, first, last)
            least = best[0][0] if len(best) == k else 1
            for at in np.flatnonzero(scores >= max(least, 1)).tolist():
                found = (int(scores[at]), -int(self.rows.ids[first + at]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _in_trees(batches: Iterator[pa.RecordBatch], documents: int, length: int, terms: int) -> Iterator[BallTree]:
    """Trees of up to about TREE documents, with entries (10^9 tf) div (1000 tf + 8 m)."""
    held: list[pa.RecordBatch] = []

    def tree() -> BallTree | None:
        table = pa.Table.from_batches(held).combine_chunks()
        held.clear()
        found, tf = table["terms"].combine_chunks(), table["tf"].combine_chunks()
        counts = np.diff(found.offsets.to_numpy())
        size = table["size"].to_numpy()
        m = np.repeat([10 + 90 * n * documents // length if length else 10 for n in size.tolist()], counts)
        tf = tf.flatten().to_numpy()
        rows = Rows(table["doc_id"].to_numpy(), np.concatenate([[0], np.cumsum(counts)]), found.flatten().to_numpy(),
                    1_000_000_000 * tf // (1000 * tf + 8 * m.astype(np.int64)))
        some = np.flatnonzero(counts)
        return BallTree(rows.take(some), terms) if len(some) else None

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= TREE:
            if built := tree():
                yield built
    if held and (built := tree()):
        yield built


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: (query id, ``rank``, ``doc_id``, ``score``).

    A term's weight falls with the number of documents that hold it, counted
    over all of ``docs``; a term counts once in a query.  Equal scores rank by
    document id.  Only scores above 0 count, so a query without terms, or
    whose terms no document holds, gives no rows.  Texts that are null hold no
    terms.  Queries are served QUERIES at a time, so any number of them fits.
    """
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text"))
    id_type = asked.schema["id"].dataType.simpleString()
    found: list[DataFrame] = []
    block: list[tuple[object, set[bytes]]] = []
    for row in asked.toLocalIterator():
        block.append((row["id"], {t for part in term_slices(row["text"]) for t in part}))
        if len(block) == QUERIES:
            found.append(_serve(docs, block, k, id_col, text_col, id_type))
            block = []
    if block or not found:
        found.append(_serve(docs, block, k, id_col, text_col, id_type))
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.union(more)
    return ranked.select(F.col("query").alias(query_id), "rank", F.col("doc_id").alias(id_col), "score")


def _serve(docs: DataFrame, block: list[tuple[object, set[bytes]]], k: int, id_col: str, text_col: str,
           id_type: str) -> DataFrame:
    terms = sorted(set().union(*(t for _, t in block)))
    vectors = staged(term_vectors(docs, terms, id_col, text_col))
    documents, length, weights = term_weights(vectors, len(terms))
    place = {t: i for i, t in enumerate(terms)}
    asked = np.zeros((len(block), len(terms)), np.int64)
    for line, (_, held) in zip(asked, block):
        line[[place[t] for t in held]] = 1
    shared = docs.sparkSession.sparkContext.broadcast((asked.astype(bool), weights, [q for q, _ in block]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, weights, names = shared.value
        queries = held * weights
        best: list[list[tuple[int, int]]] = [[] for _ in names]
        for tree in _in_trees(batches, documents, length, len(weights)):
            for query, bounds, heap in zip(queries, tree.bounds(queries.astype(float)), best):
                tree.search(query, bounds, heap, k)
        rows = [(q, -d, score) for q, heap in enumerate(best) for score, d in heap]
        yield pa.record_batch([pa.array([q for q, _, _ in rows], pa.int32()), pa.array([d for _, d, _ in rows], pa.int64()),
                               pa.array([s for _, _, s in rows], pa.int64())], names=["line", "doc_id", "score"])

    hits = map_batches(vectors.filter("size(terms) > 0"), search, "line int, doc_id long, score long")
    order = Window.partitionBy("line").orderBy(F.col("score").desc(), "doc_id")
    names = docs.sparkSession.createDataFrame(list(enumerate(q for q, _ in block)), f"line int, query {id_type}")
    return (hits.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
            .join(F.broadcast(names), "line").select("query", "rank", "doc_id", "score"))
