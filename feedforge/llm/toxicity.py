"""Toxic texts, found by a subsequence string kernel and a support vector machine.

The kernel compares short strings by the runs of four letters they have in
common, in order but not necessarily adjacent; a run with a gap counts less.  A word with inserted or missing letters, or split by spaces or
punctuation, thus stays close to the original.  A few landmark strings span
the space (Nyström), and a squared-hinge support vector machine separates in
it the strings that give toxic texts away from those of clean texts.

The decision for a string is linear in its runs, so the landmarks fold into
one weight per run, and whole texts are scored a batch at a time.  A
text is as toxic as its worst string.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from feedforge.llm.batches import map_batches
from feedforge.llm.words import text_chunks

# Letters as numbers from 1: a-z in either case, digits that stand for letters,
# and the bytes of other scripts folded onto five numbers.  0 is left out.
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
for _digit, _letter in zip(b"013457", b"oieast"):
    _SYMBOL[_digit] = _letter - 96
_SYMBOL[128:] = 27 + np.arange(128) % 5
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

RUNS = 1 << 16  # runs are hashed onto so many numbers
# Places of a run's second, third and last letter after its first, and its weight.
_SPREADS = [(1, 2, 3, np.float32(1.0)), (1, 2, 4, np.float32(0.5)), (1, 3, 4, np.float32(0.5)),
            (2, 3, 4, np.float32(0.5))]


def strings_of(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of a run of texts, the start of each string in them, and the text each string is in.

    A string is the letters between two spaces, after a 0 that marks its
    start; neighbouring single letters are one string.
    """
    symbols = _SYMBOL[data]
    breaks = np.cumsum(_SPACE[data])
    breaks += np.cumsum(np.bincount(borders[1:-1], minlength=len(data) + 1)[:len(data)])
    kept = np.flatnonzero(symbols)
    if not len(kept):
        return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.diff(breaks[kept], prepend=-1))
    text = np.searchsorted(borders, kept[starts], side="right") - 1
    single = np.diff(np.append(starts, len(kept))) == 1
    joined = np.zeros(len(starts), bool)
    joined[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    starts = starts[~joined]
    return np.insert(symbols[kept], starts, 0), starts + np.arange(len(starts)), text[~joined]


def _runs(letters: np.ndarray, at: np.ndarray | slice, a: int, b: int, c: int) -> np.ndarray:
    n = len(letters) - c
    first, second, third, last = (letters[k:k + n][at] for k in (0, a, b, c))
    return (((first * 32 + second) * 32 + third) * 32 + last) * 40503 >> 4 & RUNS - 1


def run_sums(letters: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each string the sum of its runs' ``weights`` (a vector or rows), over the string's norm."""
    n, string = len(letters), np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(letters))))
    total = np.zeros((len(starts), *weights.shape[1:]), np.float32)
    norm = np.full(len(starts), 1e-6, np.float32)
    for a, b, c, factor in _SPREADS:
        if n <= c:
            break
        same = np.flatnonzero(string[c:] == string[:n - c])
        run = _runs(letters, same, a, b, c)
        owner = string[same]
        norm += np.bincount(owner, minlength=len(starts)).astype(np.float32) * factor ** 2
        if weights.ndim == 1:
            total += np.bincount(owner, weights[run], minlength=len(starts)).astype(np.float32) * factor
        else:
            np.add.at(total, owner, weights[run] * factor)
    root = np.sqrt(norm)
    return total / (root if weights.ndim == 1 else root[:, None])


@dataclass
class ToxicityModel:
    """Weights per run, the threshold, and the logistic curve from worst margin to score."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def worst_margins(self, texts: pa.Array) -> np.ndarray:
        """The highest margin among each text's strings; -2 where it has none."""
        out = np.full(len(texts), -2.0, np.float32)
        for first, data, borders in text_chunks(texts):
            letters, starts, text = strings_of(data, borders)
            if len(starts):
                np.maximum.at(out, first + text, run_sums(letters, starts, self.weights) + np.float32(self.bias))
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        margin = self.worst_margins(texts).astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _pack(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in strings])
    return np.frombuffer(b"".join(strings), np.uint8).astype(np.int32), np.cumsum(lengths) - lengths


def _text_strings(texts: pa.Array) -> list[set[bytes]]:
    """The distinct strings of at least three letters in each text."""
    found: list[set[bytes]] = [set() for _ in range(len(texts))]
    for first, data, borders in text_chunks(texts):
        letters, starts, text = strings_of(data, borders)
        raw, ends = letters.astype(np.uint8).tobytes(), np.append(starts, len(letters)).tolist()
        for i, t in enumerate(text.tolist()):
            if ends[i + 1] - ends[i] >= 4:
                found[first + t].add(raw[ends[i]:ends[i + 1]])
    return found


def _machine(rows: np.ndarray, toxic: np.ndarray, often: np.ndarray, cost: float = 20.0) -> np.ndarray:
    """Squared-hinge SVM by Newton steps; the last weight is the bias.

    ``often`` is the number of texts that a string stands for.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float64)
    sign = np.where(toxic, 1.0, -1.0)
    share = cost * np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) * np.sqrt(often)
    ridge = np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(rows.shape[1])
    for _ in range(30):
        near = sign * (rows @ w) < 1
        some = rows[near] * share[near, None]
        new = np.linalg.solve(ridge + rows[near].T @ some, some.T @ sign[near])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _witnesses(texts: list[set[bytes]], bad: Counter, good: Counter, share: float) -> list[bytes]:
    """Strings that explain the toxic ``texts``, the one that explains most first.

    A text that a chosen string explains no longer counts for others, so the
    other words of texts that were copied many times are not taken for toxic.
    A string must occur in more of the texts left than chance allows.
    """

    def likely(n: int, m: int) -> bool:  # log probability of n toxic and m clean texts, for any of the strings
        log = n * np.log(share) + m * np.log(1 - share) + lgamma(n + m + 1) - lgamma(n + 1) - lgamma(m + 1)
        return n <= 9 * m or log > -np.log(len(bad)) - 2

    holders: dict[bytes, set[int]] = {s: set() for s, n in bad.items() if not likely(n, good[s])}
    for i, strings in enumerate(texts):
        for s in strings & holders.keys():
            holders[s].add(i)
    queue = [(-len(h), s) for s, h in holders.items()]
    heapify(queue)
    open_texts, chosen = set(range(len(texts))), []
    while queue:
        n, s = heappop(queue)
        left = len(holders[s] & open_texts)
        if left < -n:
            if not likely(left, good[s]):
                heappush(queue, (-left, s))
            continue
        chosen.append(s)
        open_texts -= holders[s]
    # Others that keep varied company: copies of a text hold the same chosen strings.
    company = [frozenset(strings & set(chosen)) for strings in texts]
    varied = [s for s, h in holders.items() if s not in chosen and not likely(len({company[i] for i in h}), good[s])]
    return chosen + sorted(varied)


def fit(texts: pa.Array, toxic: np.ndarray, landmarks: int = 300, seed: int = 5) -> ToxicityModel:
    """Learn from labelled texts which strings are toxic, then how toxic a text with them is.

    The positive examples are strings that occur in many toxic and hardly any
    clean texts; negatives come from clean texts, and the clean strings the
    machine likes best are added twice.  With no toxic or no clean texts
    every text gets the share of toxic ones as its score.
    """
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        rate = (toxic.sum() + 0.01) / (len(toxic) + 1)
        return ToxicityModel(np.zeros(RUNS, np.float32), 0.0, 0.0, float(np.log(rate / (1 - rate))))
    rng = np.random.default_rng(seed)
    found = _text_strings(texts)
    bad = Counter(s for strings, t in zip(found, toxic) if t for s in strings)
    good = Counter(s for strings, t in zip(found, toxic) if not t for s in strings)
    positive = _witnesses([strings for strings, t in zip(found, toxic) if t], bad, good, toxic.mean())
    clean = sorted(good)
    # The same with a letter inserted, as writers do to get past filters.
    positive += [s[:i] + bytes([rng.integers(1, 27)]) + s[i:] for s in positive if len(s) > 5 for i in range(2, len(s))]
    if not positive or not clean:
        positive = positive or [s for s, _ in bad.most_common(20)]
        clean = clean or [b"\x00\x01\x01\x01"]
    clean_letters, clean_starts = _pack(clean)
    often = np.array([good[s] for s in clean], float)
    picked = set(rng.choice(len(clean), min(4000, len(clean)), replace=False, p=often / often.sum()).tolist())
    for _ in range(3):
        negative = [clean[i] for i in sorted(picked)]
        strings = positive + negative
        label = np.arange(len(strings)) < len(positive)
        marks = positive[:landmarks // 2]  # whole witnesses come first
        marks += [negative[i] for i in rng.permutation(len(negative))[:landmarks - len(marks)]]
        table = np.zeros((RUNS, len(marks)), np.float32)
        letters, starts = _pack(marks)
        for i, (a, b) in enumerate(zip(starts, np.append(starts[1:], len(letters)))):
            own, norm = letters[a:b], 1e-6
            for x, y, z, factor in _SPREADS:
                if len(own) > z:
                    run = _runs(own, slice(None), x, y, z)
                    np.add.at(table[:, i], run, factor)
                    norm += len(run) * factor ** 2
            table[:, i] /= np.sqrt(norm)
        values, vectors = np.linalg.eigh(table.T @ table)
        use = values > 1e-3 * values.max()
        root = (vectors[:, use] / np.sqrt(values[use])).astype(np.float32)
        texts_of = np.array([1] * len(positive) + [max(good[s], 1) for s in negative])
        w = _machine(run_sums(*_pack(strings), table) @ root, label, texts_of)
        weights = (table @ (root @ w[:-1].astype(np.float32))).astype(np.float32)
        margins = run_sums(clean_letters, clean_starts, weights) + w[-1]
        picked |= set(np.argsort(-margins)[:1500].tolist())
    model = ToxicityModel(weights, float(w[-1]), 1.0, 0.0)
    worst = model.worst_margins(texts).astype(np.float64)
    rows, a = np.stack([worst, np.ones(len(worst))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ a, -30, 30)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2)
        a = a + np.clip(np.linalg.solve(curve, rows.T @ (toxic - p) - 1e-2 * a), -2, 2)
    model.slope, model.shift = float(max(a[0], 1e-3)), float(a[1])
    return model


def fit_on_sample(docs: DataFrame, labels: DataFrame, toxic_texts: int = 1500, clean_texts: int = 3000,
                  longest: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample: so many toxic and clean texts of at most ``longest`` characters, by hashed id."""
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")) \
        .filter("id IS NOT NULL AND toxic IN (0, 1)").distinct()
    chosen = marked.filter("toxic = 1").orderBy(F.xxhash64("id"), "id").limit(2 * toxic_texts).union(
        marked.filter("toxic = 0").orderBy(F.xxhash64("id"), "id").limit(2 * clean_texts))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .filter(F.length("text") <= longest).join(F.broadcast(chosen), "id")
    sample = rows.filter("toxic = 1").orderBy(F.xxhash64("id"), "text").limit(toxic_texts).union(
        rows.filter("toxic = 0").orderBy(F.xxhash64("id"), "text").limit(clean_texts)).toArrow()
    if not sample.num_rows:
        return ToxicityModel(np.zeros(RUNS, np.float32), 0.0, 0.0, -5.0)
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1)


def score_rows(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``name`` from 0 to 1, higher for more toxic texts.

    A null text counts as empty; a text without letters gets the lowest score
    the model gives.  Repeated rows are scored each.  A column of that name is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop(name)
    place = rows.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(shared.value.scores(batch.column(place)))],
                                  names=[*batch.schema.names, name])

    return map_batches(rows, run, StructType([*rows.schema.fields, StructField(name, DoubleType())]))


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``score``, as ``score_rows`` gives it."""
    return score_rows(docs.select(id_col, text_col), model, text_col, "score").drop(text_col)
