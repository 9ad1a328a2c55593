"""Scoring texts with a word model counted on a corpus and a log-bilinear neural model.

The neural model predicts the next frequent word, the end of the text, or
"another word" from the last frequent word and from whether another word came
in between.  Its logits are products of learned vectors.  It is trained by
noise-contrastive estimation, as the exact expectation over all counted word
pairs instead of over samples, so every training text takes part.  One matrix
product gives the normalised log-probabilities of every context.  "Another
word" is shared out by the words' own counts, so the model stays normalised
over the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.llm.batches import map_batches
from feedforge.llm.words import text_chunks, word_hashes
from feedforge.session import staged

END = np.uint64(0)  # ends every text, and counts as a token


def token_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: (first row, tokens as hashes, borders between the texts' tokens)."""
    for first, data, borders in text_chunks(texts):
        hashes, before = word_hashes(data, borders)
        yield first, np.insert(hashes, before[1:], END), before + np.arange(len(before))


def _counted(docs: DataFrame, key_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(key, n): how often ``key_of(tokens, borders)`` gives each key over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

        keys, counts, waiting, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0
        for batch in batches:
            for _, tokens, borders in token_runs(batch.column(0)):
                found, n = np.unique(key_of(tokens, borders), return_counts=True)
                waiting.append((found, n))
                size += len(found)
                if size > 1_000_000:
                    keys, counts = _merged([(keys, counts), *waiting])
                    waiting, size = [], 0
                    if len(keys) > 2_000_000:
                        yield rows()
                        keys, counts = keys[:0], counts[:0]
        keys, counts = _merged([(keys, counts), *waiting])
        yield rows()

    return map_batches(docs, run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


@dataclass
class WordModel:
    """Counts of the most common words, and the neural model over the first of them.

    ``common`` is sorted; ``role`` is a common word's number in the neural
    model, or ``other``.  ``table`` has log10 probabilities by context and next role.
    """

    common: np.ndarray
    counts: np.ndarray
    role: np.ndarray
    other: int
    table: np.ndarray | None = None

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(is common, place among the common words, role) of each token."""
        if not len(self.common):
            return np.zeros(len(tokens), bool), np.zeros(len(tokens), np.int64), np.full(len(tokens), self.other)
        place = np.minimum(np.searchsorted(self.common, tokens), len(self.common) - 1)
        known = self.common[place] == tokens
        return known, place, np.where(known, self.role[place], self.other)

    def contexts(self, role: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Twice the role of the last frequent word (``other`` at the start), plus one if another word follows it."""
        begins = np.repeat(borders[:-1], np.diff(borders))
        place = np.arange(len(role))
        last = np.maximum.accumulate(np.where(role != self.other, place, -1))
        last = np.concatenate([[-1], last[:-1]])
        inside = last >= begins
        return 2 * np.where(inside, role[last], self.other) + (np.where(inside, last, begins - 1) != place - 1)


def train_log_bilinear(pairs: np.ndarray, size: int = 32, noise: int = 20, steps: int = 250,
                       seed: int = 3) -> np.ndarray:
    """Log10 probabilities (context, next) from counts of the same shape, by noise-contrastive estimation."""
    rng = np.random.default_rng(seed)
    pairs = pairs / max(pairs.sum(), 1)
    unigram = pairs.sum(0) + 1e-9
    unigram /= unigram.sum()
    context = pairs.sum(1)
    noise_weight = noise * context[:, None] * unigram[None, :]
    threshold = np.log(noise * unigram)
    weights = [rng.normal(0, 0.1, (pairs.shape[0], size)), rng.normal(0, 0.1, (pairs.shape[1], size)), np.log(unigram)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        c, r, b = weights
        data = 1 / (1 + np.exp(-(c @ r.T + b - threshold)))  # probability of data rather than noise
        slope = pairs * (1 - data) - noise_weight * data
        # Each context's gradient is scaled by its own share, so rare contexts learn as fast.
        for i, g in enumerate((slope @ r - 1e-6 * c, slope.T @ c - 1e-6 * r, slope.sum(0))):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            rate = 0.05 * (1 - step / (steps + 1))
            weights[i] = weights[i] + rate * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-12)
    c, r, b = weights
    logits = c @ r.T + b
    logits -= logits.max(1, keepdims=True)
    return (logits - np.log(np.exp(logits).sum(1, keepdims=True))) / np.log(10)


def score_texts(docs: DataFrame, training: Column, frequent: int = 512, common: int = 100_000,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all texts by models learned from the rows where ``training`` holds.

    One row per row of ``docs``: the id, ``n_tokens`` (words plus the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one unigram model) and ``score`` (the neural model), both as log10
    probability of the text.  A null text counts as empty; repeated rows are
    scored each.  Without training texts every token is unknown.

    ``common`` words are looked up in memory.  All others are joined with
    their counts, so none is a frequent join key.
    """
    texts = docs.filter(F.coalesce(training, F.lit(False))).select(F.col(text_col))
    counts = staged(_counted(texts, lambda tokens, borders: tokens))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = counts.orderBy(F.desc("n"), "key").limit(common).toArrow()
    keys, numbers = top["key"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(keys)
    role = np.minimum(np.arange(len(keys)), frequent)[order]
    model = WordModel(keys[order], numbers[order], role, frequent)
    if len(keys) and model.look_up(np.array([END]))[2][0] == frequent:  # the end has a role of its own
        model.role[np.searchsorted(model.common, END)] = frequent - 1
        last = np.flatnonzero(order == frequent - 1)
        model.role[last] = frequent
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def pair(tokens: np.ndarray, borders: np.ndarray) -> np.ndarray:
        model = shared.value
        role = model.look_up(tokens)[2]
        return (model.contexts(role, borders) * (model.other + 1) + role).astype(np.uint64)

    found = _counted(texts, pair).toArrow()  # at most 2 (frequent + 1)^2 rows
    pairs = np.zeros(2 * (frequent + 1) ** 2)
    pairs[found["key"].to_numpy()] = found["n"].to_numpy()
    table = train_log_bilinear(pairs.reshape(-1, frequent + 1))
    in_model = model.role != frequent
    rest = total - int(model.counts[in_model].sum()) + distinct - int(in_model.sum()) + 1
    scorer = docs.sparkSession.sparkContext.broadcast(
        WordModel(model.common, model.counts, model.role, frequent, table))
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = scorer.value, TaskContext.get().partitionId() << 33
        weight = np.log10(model.counts + 1.0)
        for batch in batches:
            parts: list[list[np.ndarray]] = []
            for _, tokens, borders in token_runs(batch.column(1)):
                known, place, role = model.look_up(tokens)
                log_count = np.where(known, weight[place] if len(weight) else 0.0, 0.0)
                other = role == model.other
                neural = model.table[model.contexts(role, borders), role] + other * (log_count - np.log10(rest))
                rare = np.concatenate([[0], np.cumsum(~known)])[borders]
                sums = [np.add.reduceat(x, borders[:-1]) for x in (known.astype(np.int64), log_count, neural)]
                parts.append([np.diff(borders), *sums, np.diff(rare), tokens[~known].view(np.int64)])
            n, known, base, neural, rare, words = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0)] * 6
            offsets = pa.array(np.concatenate([[0], np.cumsum(rare)]).astype(np.int32))
            yield pa.record_batch(
                [batch.column(0), pa.array(np.arange(row, row + len(n))), pa.array(n.astype(np.int64)),
                 pa.array(known.astype(np.int64)), pa.array(base.astype(float)), pa.array(neural.astype(float)),
                 pa.ListArray.from_arrays(offsets, pa.array(words.astype(np.int64)))],
                names=[id_col, "_row", "n_tokens", "_known", "_base", "_neural", "_rare"])
            row += len(n)

    scored = staged(map_batches(docs.select(F.col(id_col), F.col(text_col)), run,
                                f"`{id_col}` {kind}, _row long, n_tokens long, _known long, _base double, "
                                "_neural double, _rare array<long>"))
    rare = scored.select("_row", F.explode("_rare").alias("key")).join(counts, "key") \
        .groupBy("_row").agg(F.count(F.lit(1)).alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_logs"))
    logs, more = F.coalesce("_logs", F.lit(0.0)), F.coalesce("_more", F.lit(0))
    return scored.drop("_rare").join(rare, "_row", "left").select(
        id_col, "n_tokens", (F.col("_known") + more).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_base") + logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("_neural") + logs).alias("score"))
