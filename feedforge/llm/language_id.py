"""Language of a text from its character n-grams, by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed runs of one to three letters, word
borders included.  Weights are trained one text at a time by
follow-the-regularised-leader with elastic-net penalties, which leaves most of
them at zero, and a temperature fitted on texts set aside turns the model's
margins into honest probabilities.

Document frequencies cover every training text.  The weights come from a
bounded sample of them, ``per_language`` texts of each language by hashed id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm.batches import map_batches, text_slices

UNDETERMINED = "und"
BUCKETS = 1 << 16
ORDERS = 3
CHUNK = 1 << 20
SPACER = " " * ORDERS  # keeps the n-grams of neighbouring texts apart
_FACTORS = np.array([[0x9E3779B1, 0, 0], [0x85EBCA6B, 0xC2B2AE35, 0], [0x27D4EB2F, 0x165667B1, 0xD3A2646D]], np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all n-grams in runs of texts: (rows, buckets, borders).

    ``buckets`` has a line per n-gram length; columns ``borders[i]`` up to
    ``borders[i + 1]`` belong to row ``rows[i // 2]`` for even ``i``, and to
    no text for odd ``i``.  Long texts come in several runs, cut between words.
    """
    run: list[tuple[int, str]] = []
    held = 0
    for row, text in enumerate(texts):
        for part in text_slices(text or "", CHUNK):
            run.append((row, part.lower()))
            held += len(part)
            if held >= CHUNK:
                yield _bucket_run(run)
                run, held = [], 0
    if run:
        yield _bucket_run(run)


def _bucket_run(run: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    joined = SPACER + SPACER.join(part for _, part in run) + SPACER
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    ends = np.cumsum([len(part) + ORDERS for _, part in run])
    borders = np.stack([ends - [len(part) for _, part in run], ends], axis=1).ravel()
    # Other characters count as one space after a word; the spacers all stay.
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    for k in range(ORDERS):
        kept[ends + k] = True
    kept[:ORDERS] = True
    places = np.concatenate([[0], np.cumsum(kept)])[borders]
    places[::2] -= 1  # a text begins with the space before its first letter
    points = np.where(letter, points, np.uint32(32))[kept]
    padded = np.concatenate([points, np.full(ORDERS, 32, np.uint32)])
    n = len(points)
    buckets = np.empty((ORDERS, n), np.int32)
    for order in range(ORDERS):
        h = np.zeros(n, np.uint32)
        for k in range(order + 1):
            h += padded[k:k + n] * _FACTORS[order, k]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        buckets[order] = h >> np.uint32(16)
    return np.array([row for row, _ in run]), buckets, places


def _text_sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text of a run."""
    sums = np.add.reduceat(np.append(values, 0), borders)[::2]
    return np.where(borders[1::2] > borders[::2], sums, 0)


@dataclass
class LanguageModel:
    """``weights`` (language, bucket) already hold the inverse document frequencies."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability; UNDETERMINED and 0 for texts without letters."""
        sums = np.zeros((len(texts), len(self.languages)))
        grams = np.zeros(len(texts))
        for rows, buckets, borders in gram_buckets(texts):
            size = borders[1::2] - borders[::2]
            size *= size > 1
            np.add.at(grams, rows, size * ORDERS)
            for k, weights in enumerate(self.weights):
                total = weights[buckets[0]]
                for order in range(1, ORDERS):
                    total += weights[buckets[order]]
                np.add.at(sums[:, k], rows, np.where(size > 0, _text_sums(total, borders), 0))
        known = (grams > 0) & (len(self.languages) > 0)
        if not known.any():
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        chances = _softmax((sums / np.maximum(grams, 1)[:, None] + self.bias) / self.temperature)
        best = chances.argmax(axis=1)
        return ([self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, known)],
                np.where(known, chances.max(axis=1), 0.0))


def _softmax(margins: np.ndarray) -> np.ndarray:
    e = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame, text_col: str = "text", lanes: int = 32) -> tuple[int, np.ndarray]:
    """(texts, how many texts hold each bucket) over all ``docs``.

    Tasks count into one table each; ``lanes`` tasks add these up, so the
    driver gets at most ``lanes`` tables, whatever the size of the corpus.
    """
    schema = "lane long, texts long, counts binary"

    def packed(lane: int, texts: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([lane]), pa.array([texts]), pa.array([counts.tobytes()], pa.binary())],
                               names=["lane", "texts", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        counts, texts = np.zeros(BUCKETS, np.int64), 0
        seen = np.zeros(BUCKETS, np.uint8)
        for batch in batches:
            texts += batch.num_rows
            last = -1
            for rows, buckets, borders in gram_buckets(batch.column(0).to_pylist()):
                for row, a, b in zip(rows.tolist(), borders[::2].tolist(), borders[1::2].tolist()):
                    if row != last:
                        counts += seen
                        seen[:] = 0
                        last = row
                    if b - a > 1:
                        seen[buckets[:, a:b]] = 1
            counts += seen
            seen[:] = 0
        yield packed(TaskContext.get().partitionId() % lanes, texts, counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            texts += sum(batch.column(1).to_pylist())
            for part in batch.column(2):
                counts += np.frombuffer(part.as_py(), np.int64)
        yield packed(0, texts, counts)

    tables = map_batches(docs.select(text_col), count, schema).repartition(lanes, "lane")
    texts, counts = 0, np.zeros(BUCKETS, np.int64)
    for row in map_batches(tables, add, schema).toLocalIterator():
        texts += row["texts"]
        counts += np.frombuffer(row["counts"], np.int64)
    return texts, counts


def training_sample(docs: DataFrame, per_language: int, languages: int, id_col: str, text_col: str,
                    lang_col: str) -> pa.Table:
    """(lang, buckets, counts) of up to ``per_language`` texts of each of the most frequent ``languages``.

    A hash of the id thins out frequent languages first, so that ranking gets
    about twice the rows it keeps, however many texts a language has.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    labelled = named.filter("lang IS NOT NULL").select("id", "lang")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages)
    share = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000_000)) * F.col("count") < 2_000_000_000 * per_language
    w = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    drawn = (labelled.join(F.broadcast(sizes), "lang").filter(share).withColumn("place", F.row_number().over(w))
             .filter(F.col("place") <= per_language).select("id", "lang").distinct())
    texts = named.join(F.broadcast(drawn), ["id", "lang"], "left_semi").select("lang", "text")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[np.zeros(0, np.int32)] for _ in range(batch.num_rows)]
            for rows, buckets, borders in gram_buckets(batch.column(1).to_pylist()):
                for row, a, b in zip(rows.tolist(), borders[::2].tolist(), borders[1::2].tolist()):
                    if b - a > 1:
                        found[row].append(buckets[:, a:b].ravel())
            pairs = [np.unique(np.concatenate(parts), return_counts=True) for parts in found]
            yield pa.record_batch([batch.column(0), pa.array([b for b, _ in pairs], pa.list_(pa.int32())),
                                   pa.array([n for _, n in pairs], pa.list_(pa.int64()))],
                                  names=["lang", "buckets", "counts"])

    return map_batches(texts, grams, "lang string, buckets array<int>, counts array<long>").toArrow()


def fit(docs: DataFrame, per_language: int = 1500, most_languages: int = 200, epochs: int = 3, rate: float = 0.5,
        l1: float = 1e-4, l2: float = 1e-3, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang") -> LanguageModel:
    """Learn the languages that ``docs`` are labelled with.

    Weights come from up to ``per_language`` texts of each of the
    ``most_languages`` most frequent languages.  Texts that are null or
    without letters, and null labels, teach nothing; without any other text,
    every text is UNDETERMINED.
    """
    texts, holding = document_frequencies(docs, text_col)
    idf = np.log((1 + texts) / (1 + holding)) + 1
    sample = training_sample(docs, per_language, most_languages, id_col, text_col, lang_col)
    rows = [(lang, np.array(b), np.array(n, float)) for lang, b, n in zip(*(c.to_pylist() for c in sample.columns)) if b]
    languages = sorted({lang for lang, _, _ in rows})
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0), 1.0)
    # The same order in every run, however the rows arrived.
    order = np.random.default_rng(7).permutation(
        sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][1].tobytes(), rows[i][2].tobytes())))
    vectors = [(languages.index(rows[i][0]), rows[i][1], idf[rows[i][1]] * rows[i][2] / rows[i][2].sum()) for i in order]
    aside = vectors[::5] if len(vectors) >= 50 else vectors
    learned = [v for i, v in enumerate(vectors) if i % 5 or len(vectors) < 50]
    weights, bias = _follow_the_leader(learned, len(languages), epochs, rate, l1, l2)
    margins = np.array([weights[:, b] @ x + bias for _, b, x in aside])
    return LanguageModel(languages, (weights * idf).astype(np.float32), bias,
                         _temperature(margins, np.array([y for y, _, _ in aside])))


def _follow_the_leader(vectors: list, languages: int, epochs: int, rate: float, l1: float,
                       l2: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by FTRL-proximal steps, each touching only the n-grams of one text."""
    z, n = np.zeros((BUCKETS + 1, languages)), np.zeros((BUCKETS + 1, languages))

    def leader(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1e-3 + np.sqrt(n[at])) / rate + l2)

    for _ in range(epochs):
        for label, buckets, x in vectors:
            at, x = np.append(buckets, BUCKETS), np.append(x, 0.1)[:, None]
            w = leader(at)
            error = _softmax((w * x).sum(axis=0))
            error[label] -= 1
            g = x * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    w = leader(slice(None))
    return w[:BUCKETS].T.copy(), w[BUCKETS] * 0.1


def _temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels of texts set aside are likeliest."""
    def loss(t: float) -> float:
        return -np.log(_softmax(margins / t)[np.arange(len(labels)), labels] + 1e-12).mean()

    return min(np.geomspace(0.05, 20, 121).tolist(), key=loss)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Each row's id, ``lang_pred`` and ``score``, the calibrated probability of that language.

    A text that is null or has no letter is UNDETERMINED, with a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = shared.value.predict(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                  names=[id_col, "lang_pred", "score"])

    return map_batches(rows, run, f"{id_col} {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")
