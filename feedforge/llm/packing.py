"""Packing token sequences into as few fixed-length training sequences as possible.

Documents become token ids, over-long ones are cut, and the pieces are packed
by minimum bin slack: each sequence starts with the longest piece left, and a
bitset subset-sum over the lengths still available finds the fullest
combination that fits, which is then removed.  Pieces of one length are
interchangeable, so the search runs over the number of pieces of each length
(at most ``capacity`` numbers, however many documents there are) and a found
combination is used as often as its lengths last.  Which piece takes which
place follows from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm.batches import map_batches, tokenizer_file
from feedforge.llm.vocabulary import END_OF_TEXT, Memo, encoding
from feedforge.session import staged


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best, the longest piece included.

    ``counts`` holds the pieces left by length, longest first.  Bit ``s`` of
    ``reachable`` is set when some of the lengths seen so far sum to ``s``.
    """
    seed = next(iter(counts))
    room = capacity - seed
    full = (1 << room + 1) - 1
    reachable, steps = 1, []
    for length, n in counts.items():
        if length > room:
            continue
        n = min(n - (length == seed), room // length)
        part = 1
        while n > 0:
            take = min(part, n)
            steps.append((length, take, reachable))
            reachable |= reachable << length * take & full
            n -= take
            part *= 2
        if reachable >> room & 1:
            break
    total = reachable.bit_length() - 1
    chosen = {seed: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Places for all pieces: per length, rows of (first rank, first sequence, pieces a sequence, offset)."""
    left = {k: counts[k] for k in sorted(counts, reverse=True) if counts[k]}
    used = dict.fromkeys(left, 0)
    places: dict[int, list] = {k: [] for k in left}
    sequence = 0
    while left:
        chosen = fullest(left, capacity)
        times = min(left[k] // n for k, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            places[length].append((used[length], sequence, n, offset))
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
            offset += length * n
        sequence += times
    return {k: np.array(v, np.int64) for k, v in places.items()}


@lru_cache(maxsize=2)
def _encoder(ranks_file: str):
    """Text to its token ids as little-endian unsigned 32-bit bytes."""
    enc = encoding(ranks_file)
    memo = Memo(lambda unknown: [array("I", enc.encode_ordinary(s)).tobytes() for s in unknown])

    def encode(text: str) -> bytes:
        if END_OF_TEXT in text:
            return array("I", enc.encode(text, allowed_special="all")).tobytes()
        return b"".join(memo.of_text(text))

    return encode


def token_pieces(docs: DataFrame, capacity: int, ranks_file: str, end_id: int, id_col: str,
                 text_col: str) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, ``end_id`` after each document.

    ``_task`` and ``_nth`` number the pieces of one length within a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(ranks_file), array("I", [end_id]).tobytes()
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64).tolist()
        for batch in batches:
            rows, piece, start, length, crc, nth = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // 4
                first = n % capacity or capacity
                for i, begin in enumerate(chain([0], range(first, n, capacity))):
                    size = capacity if i else first
                    rows.append(row)
                    piece.append(i)
                    start.append(begin)
                    length.append(size)
                    crc.append(zlib.crc32(ids[4 * begin:4 * (begin + size)]))
                    nth.append(seen[size])
                    seen[size] += 1
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                 pa.array([task] * len(rows), pa.int32()), pa.array(nth, pa.int64())],
                names=[id_col, "piece", "start", "length", "ids_crc32", "_task", "_nth"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col), F.col(text_col)), run,
                       f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, "
                       "_task int, _nth long")


def pack(docs: DataFrame, capacity: int = 2048, ranks_file: str | None = None, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens, placed in sequences of at most ``capacity`` tokens.

    One row per piece: the id, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (tokens before it in the sequence).  Only documents longer than
    ``capacity`` are cut; their first piece takes the remainder.  A null or
    empty text is the end id alone.  Repeated rows are packed each; an empty
    table packs into no rows.
    """
    path = ranks_file or tokenizer_file("byte_bpe_50k.tiktoken")
    pieces = staged(token_pieces(docs, capacity, path, end_id, id_col, text_col))
    by_task = staged(pieces.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("_n")))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = plan_sequences(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("_task", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = pieces.join(before, ["_task", "length"]).select(
        id_col, "piece", "start", "length", "ids_crc32", (F.col("_before") + F.col("_nth")).alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(i).to_numpy() for i in (3, 5))
            sequence, offset = np.zeros((2, len(ranks)), np.int64)
            order = np.argsort(lengths, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
                length = int(lengths[rows[0]])
                table = places[length]
                first, start, each, at = table[np.searchsorted(table[:, 0], ranks[rows], side="right") - 1].T
                sequence[rows] = start + (ranks[rows] - first) // each
                offset[rows] = at + (ranks[rows] - first) % each * length
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                  names=[*batch.schema.names[:5], "sequence_id", "offset"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(ranked, place, f"`{id_col}` {kind}, piece int, start long, length long, "
                                      "ids_crc32 long, sequence_id long, offset long")
