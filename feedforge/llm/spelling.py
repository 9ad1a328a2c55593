"""Grouping spelling variants: words that differ by one inserted, deleted or replaced letter.

The vocabulary is cut into blocks in which every pair of such words surely
meets (:func:`blocks`).  Each block keeps a bit-sliced position index: for
every place and letter, the set of words with that letter there, as one bit
per word.  All words of the block are then read letter by letter, and sets of
words that match so far without an error, or with one, are carried along by
whole-word bit operations.  An inserted or missing letter means comparing with
the sets one place further or back.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.batches import map_batches, text_slices
from feedforge.session import ship_package, staged

BLOCK = 2048
QUERIES = 512  # words compared with a block at once
PIECE = 3
_words = re.compile("[A-Za-zÀ-ÿ]+").findall


def count_words(docs: DataFrame, text_col: str = "text", letters: int = 6, held: int = 200_000) -> DataFrame:
    """(``word``, ``n``) over all texts: runs of Latin letters, A-Z as a-z, of at least ``letters`` letters.

    Each task adds up to ``held`` words at a time before they are shuffled, so
    a frequent word costs one row a task.  A null text has no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                   names=["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                for part in text_slices(text or ""):
                    counts.update(_words(part.encode().lower().decode()))  # of bytes, only A-Z change
                if len(counts) > held:
                    yield rows()
                    counts.clear()
        yield rows()

    partial = map_batches(docs.select(text_col), count, "word string, n long")
    return partial.filter(F.length("word") >= letters).groupBy("word").agg(F.sum("n").alias("n"))


def blocks(words: DataFrame, count: int) -> DataFrame:
    """``words`` repeated with a ``block`` number, so that any two near words share a block.

    For the length of the shorter of two near words, both are cut into pieces
    of up to PIECE letters.  One edit touches one piece, so the letters before
    and after that piece are equal in both; their hash names the block.
    """
    keys = F.expr(f"""flatten(transform(array(length(word), length(word) - 1), size ->
        transform(sequence(0, greatest(2, ceil(size / {PIECE})) - 1), piece -> xxhash64(size, piece,
            left(word, cast(floor(piece * size / greatest(2, ceil(size / {PIECE}))) as int)),
            right(word, cast(size - floor((piece + 1) * size / greatest(2, ceil(size / {PIECE}))) as int))))))""")
    return words.select("word", "n", F.explode(keys).alias("key")).select(
        "word", "n", F.pmod("key", F.lit(count)).cast("int").alias("block")).distinct()


def near_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of all pairs of ``words`` that one edit turns into each other, both ways round."""
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    lengths = lengths[order]
    letters = np.frombuffer("".join(words[i] for i in order).encode("utf-32-le"), np.uint32).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - starts[owner]
    # The index: one line of bits for each (place, letter) that occurs; line 0 has none.
    slots, line = np.unique(place << 21 | letters, return_inverse=True)
    bits = np.zeros((len(slots) + 1, -(-len(words) // 64) * 64), bool)
    bits[line + 1, owner] = True
    index = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    def having(at: int, wanted: np.ndarray) -> np.ndarray:
        """The words with the ``wanted`` letters at place ``at``."""
        key = at << 21 | wanted
        found = np.searchsorted(slots, key)
        hit = slots[np.minimum(found, len(slots) - 1)] == key
        return index[np.where(hit & (at >= 0), found + 1, 0)]

    def of_length(size: int) -> np.ndarray:
        row = np.zeros(bits.shape[1], bool)
        row[np.searchsorted(lengths, size):np.searchsorted(lengths, size, side="right")] = True
        return np.packbits(row, bitorder="little").view(np.uint64)

    left, right = [], []
    for size in np.unique(lengths).tolist():
        same = np.flatnonzero(lengths == size)
        for first in range(0, len(same), QUERIES):
            asked = same[first:first + QUERIES]
            exact = np.full((len(asked), index.shape[1]), ~np.uint64(0))
            replaced, longer, shorter = (np.zeros_like(exact) for _ in range(3))
            for at in range(size):
                letter = letters[starts[asked] + at]
                here = having(at, letter)
                replaced = (replaced & here) | (exact & ~here)
                longer = (longer | exact) & having(at + 1, letter)
                shorter = (shorter & having(at - 1, letter)) | exact
                exact = exact & here
            near = ((replaced & of_length(size)) | ((longer | exact) & of_length(size + 1))
                    | (shorter & of_length(size - 1)))
            a, b = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little"))
            left.append(order[asked[a]])
            right.append(order[b])
    return np.concatenate(left), np.concatenate(right)


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``near``, ``near_n``) for every two ``words`` that differ by one edit."""
    expected = words.select(F.sum(F.length("word"))).first()[0] or 0
    count = max(1, expected // BLOCK)  # about two rows for every PIECE letters

    def search(table: pa.Table) -> pa.Table:
        a, b = near_pairs(table["word"].to_pylist())
        return pa.table({"word": table["word"].take(pa.array(a)), "near": table["word"].take(pa.array(b)),
                         "near_n": table["n"].take(pa.array(b))})

    ship_package(words.sparkSession)
    found = blocks(words, count).groupBy("block").applyInArrow(search, "word string, near string, near_n long")
    return found.distinct()  # two words may meet in several blocks


def variant_forms(counts: DataFrame, least: int = 5, ratio: int = 5) -> DataFrame:
    """Each word with at least ``least`` occurrences, and the word it is a variant of, if any.

    A word's ``form`` is its most frequent near word, the first in code-point
    order among equals, when that occurs at least ``ratio`` times as often.
    ``root`` is reached by following forms to the end.  ``n_near`` counts the near words.
    """
    words = staged(counts.filter(F.col("n") >= least).select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best")
    nearest = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    joined = words.join(nearest, "word", "left")
    taken = -F.col("best.order") >= F.col("n") * ratio
    forms = staged(joined.select("word", F.when(taken, F.col("best.near")).alias("form"), "n",
                                 F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 F.when(taken, -F.col("best.order")).alias("form_n")))
    return forms.join(_roots(forms.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): every form replaced by its own form until none has one.

    Counts grow at least ``ratio``-fold with each step, so chains are short,
    and each round halves what is left of them.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = staged(roots.join(onward, "root", "left"))
        roots = after.select("word", F.coalesce("next", "root").alias("root"))
        if after.filter("next IS NOT NULL").isEmpty():
            return roots
