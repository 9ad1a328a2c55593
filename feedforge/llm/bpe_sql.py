"""Byte-level BPE encoding and decoding as recursive DuckDB queries.

Each task encodes the distinct words of its texts in an in-memory DuckDB: one
row per token position, joined with the merge table on each adjacent pair.
Every step contracts each word's leftmost pair of lowest rank, until no pair
of any word is in the table.  Ordered aggregation turns positions back into
id lists, and ids into bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedforge.llm.batches import map_batches, tokenizer_file
from feedforge.llm.token_counts import merged
from feedforge.llm.vocabulary import load_ranks, stretches, word_splitter

# A symbol's id is its word's number and its first byte's place, in {bits} bits;
# `next` is the id of the symbol after it.  `best` is the pair a word contracts:
# rank, left place, right place and the place after the right one, packed in that
# order, so that the least one is the leftmost of the lowest rank.  The left symbol
# takes the pair's rank as its token, the right one goes.  A word without a pair is
# finished and drops out.
ENCODE = """
WITH RECURSIVE steps AS (
    SELECT 0 AS step, id, id + 1 AS next, token FROM symbols
    UNION ALL
    SELECT step + 1, id,
           CASE WHEN id & {last} = best >> 2 * {bits} & {last} THEN (id >> {bits} << {bits}) + (best & {last}) ELSE next END,
           CASE WHEN id & {last} = best >> 2 * {bits} & {last} THEN best >> 3 * {bits} ELSE token END
    FROM steps JOIN (
        SELECT l.id >> {bits} AS word,
               min(((merges.rank * ({last} + 1) + (l.id & {last})) * ({last} + 1) + (r.id & {last})) * ({last} + 1)
                   + (r.next & {last})) AS best
        FROM steps AS l JOIN steps AS r ON l.next = r.id
             JOIN merges ON merges.pair = l.token * 65536 + r.token
        GROUP BY word
    ) AS chosen ON chosen.word = id >> {bits}
    WHERE id & {last} <> best >> {bits} & {last}
)
SELECT last.word, list(token ORDER BY id) AS ids
FROM steps JOIN (SELECT id >> {bits} AS word, max(step) AS step FROM steps GROUP BY word) AS last
     ON last.word = id >> {bits} AND last.step = steps.step
GROUP BY last.word
"""

DECODE = """
SELECT word, string_agg(vocabulary.piece, '' ORDER BY place) AS hex
FROM (SELECT word, unnest(ids) AS rank, generate_subscripts(ids, 1) AS place FROM coded)
JOIN vocabulary USING (rank)
GROUP BY word
"""

# Bits of a place within a word, and how many words of that length one query codes.
# Each step rewrites every open word whole, so long words go apart from the others.
# What 16 bits of rank and three places leave no room for is merged in Python.
PLACES = ((9, 20_000), (15, 200))
TEXT_AT_ONCE = 4_000_000


class WordCoder:
    """Encodes and decodes lists of words with one DuckDB connection."""

    def __init__(self, ranks_file: str):
        import duckdb

        self.ranks = ranks = load_ranks(ranks_file)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [(ranks[token[:i]] * 65536 + ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._load("merges", pair=[p for p, _ in pairs], rank=[r for _, r in pairs])
        self._load("vocabulary", piece=[token.hex() for token in ranks], rank=list(ranks.values()))

    def _load(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each non-empty word."""
        ids: list = [[self.ranks[word]] if word in self.ranks else None for word in words]
        shortest = 0
        for bits, at_once in PLACES:
            open_words = [i for i, found in enumerate(ids) if found is None and shortest <= len(words[i]) < 1 << bits]
            for first in range(0, len(open_words), at_once):
                part = open_words[first:first + at_once]
                for i, found in zip(part, self._contracted([words[i] for i in part], bits)):
                    ids[i] = found
            shortest = 1 << bits
        return [[self.ranks[token] for token in merged(word, self.ranks)] if found is None else found
                for word, found in zip(words, ids)]

    def _contracted(self, words: list[bytes], bits: int) -> list[list[int]]:
        lengths = np.array([len(word) for word in words])
        begins = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(words), np.uint8)
        symbol = np.repeat((np.arange(len(words)) << bits) - begins, lengths) + np.arange(len(data))
        self.db.register("symbols", pa.table({"id": symbol, "token": self.single[data]}))
        coded = self.db.sql(ENCODE.format(bits=bits, last=(1 << bits) - 1)).to_arrow_table()
        return [ids for _, ids in sorted(zip(coded["word"].to_pylist(), coded["ids"].to_pylist()))]

    def decode(self, ids: list[list[int]]) -> list[bytes]:
        """The bytes of each non-empty id list."""
        self.db.register("coded", pa.table({"word": np.arange(len(ids)), "ids": pa.array(ids, pa.list_(pa.int64()))}))
        found = self.db.sql(DECODE).to_arrow_table()
        texts = dict(zip(found["word"].to_pylist(), found["hex"].to_pylist()))
        return [bytes.fromhex(texts[i]) for i in range(len(ids))]


def words_of(text: str) -> list[str]:
    """The matches of the split pattern, in order."""
    split_words = word_splitter()
    first, *rest = stretches(text)
    words = split_words(first)
    for stretch in rest:
        if stretch.isalpha():
            words.append(" " + stretch)
        else:
            words += split_words(" " + stretch)
    return words


class TextCoder:
    """Codes whole texts and remembers the words of late.

    ``recent`` takes every word used; when it is full it becomes ``older``,
    and words that are not used again before the next change are forgotten.
    """

    def __init__(self, ranks_file: str, remembered: int = 400_000):
        self.coder = WordCoder(ranks_file)
        self.recent: dict[str, tuple[str, bytes]] = {}
        self.older: dict[str, tuple[str, bytes]] = {}
        self.remembered = remembered

    def code(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        """For each text its ids, joined by spaces, and the bytes decoded from them."""
        split = [words_of(text) for text in texts]
        used = set().union(*split)
        new = []
        for word in used - self.recent.keys():
            known = self.older.get(word)
            if known is None:
                new.append(word)
            else:
                self.recent[word] = known
        if new:
            ids = self.coder.encode([word.encode() for word in new])
            coded = zip([" ".join(map(str, found)) for found in ids], self.coder.decode(ids))
            self.recent.update(zip(new, coded))
        for words in split:
            coded = [self.recent[word] for word in words]
            yield " ".join([ids for ids, _ in coded]), b"".join([piece for _, piece in coded])
        if len(self.recent) > self.remembered:
            self.recent, self.older = {}, self.recent


@lru_cache(maxsize=1)
def text_coder(ranks_file: str) -> TextCoder:
    return TextCoder(ranks_file)


def encode_and_decode(docs: DataFrame, per_text, result: str, ranks_file: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and what ``per_text`` makes of its ids and decoded bytes.

    ``per_text`` gets the ids as text joined by single spaces and the decoded
    bytes, and returns a tuple of the columns that the DDL string ``result``
    names.  A null text counts as empty: no ids, no bytes.  Strings that look
    like special tokens are ordinary text.  Repeated rows are coded each.
    """
    path = ranks_file or tokenizer_file("byte_bpe_50k.tiktoken")
    kind = docs.schema[id_col].dataType.simpleString()
    schema = to_arrow_schema(StructType.fromDDL(result))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = text_coder(path)
        for batch in batches:
            rows, waiting, size = [], [], 0
            for text in batch.column(1):
                text = text.as_py() or ""
                waiting.append(text)
                size += len(text)
                if size > TEXT_AT_ONCE:
                    rows += [per_text(*coded) for coded in coder.code(waiting)]
                    waiting, size = [], 0
            rows += [per_text(*coded) for coded in coder.code(waiting)]
            columns = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)]
            yield pa.record_batch([batch.column(0), *columns], names=[id_col, *schema.names])

    return map_batches(docs.select(F.col(id_col), F.col(text_col)), run, f"`{id_col}` {kind}, {result}")
