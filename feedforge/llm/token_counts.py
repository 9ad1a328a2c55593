"""How many tokens a byte-level BPE vocabulary makes of each text.

Each word is merged with a heap of adjacent pairs over a linked list of
symbols: the pair of lowest rank, leftmost first, is popped and joined until
none is left.  A word's count is its bytes minus its merges; no token ids are
made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.batches import map_batches, tokenizer_file
from feedforge.llm.vocabulary import END_OF_TEXT, Memo, load_ranks, word_splitter


def merged(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The tokens of one word."""
    if word in ranks:
        return [word]
    pieces: list[bytes | None] = [word[i:i + 1] for i in range(len(word))]
    after = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    heap = [(rank, i, 2) for i in range(len(word) - 1)
            if (rank := ranks.get(word[i:i + 2])) is not None]
    heapify(heap)
    end = len(word)
    while heap:
        _, i, size = heappop(heap)
        left = pieces[i]
        if left is None or (j := after[i]) == end or len(left) + len(pieces[j]) != size:
            continue  # one side has been merged since this pair was pushed
        joined = pieces[i] = left + pieces[j]
        pieces[j] = None
        k = after[i] = after[j]
        if k != end:
            before[k] = i
            pair = joined + pieces[k]
            if (rank := ranks.get(pair)) is not None:
                heappush(heap, (rank, i, len(pair)))
        h = before[i]
        if h >= 0:
            pair = pieces[h] + joined
            if (rank := ranks.get(pair)) is not None:
                heappush(heap, (rank, h, len(pair)))
    return [p for p in pieces if p is not None]


@lru_cache(maxsize=2)
def text_counter(ranks_file: str):
    """A function from text to its number of tokens; keeps what it learns between batches."""
    ranks = load_ranks(ranks_file)
    words: dict[str, int] = {}

    def count(word: str) -> int:
        n = words.get(word)
        if n is None:
            if len(words) > 300_000:
                words.clear()
            n = words[word] = len(merged(word.encode(), ranks))
        return n

    split_words = word_splitter()
    memo = Memo(lambda unknown: [sum(map(count, split_words(s))) for s in unknown])

    def count_text(text: str) -> int:
        if END_OF_TEXT not in text:
            return sum(memo.of_text(text))
        parts = text.split(END_OF_TEXT)
        return len(parts) - 1 + sum(sum(memo.of_text(part)) for part in parts)

    return count_text


def count_tokens(docs: DataFrame, ranks_file: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    A null text counts as empty: no bytes, no tokens.  The end-of-text string
    inside a text is one token.  Repeated rows and null ids are kept as they
    are; other columns are ignored.
    """
    path = ranks_file or tokenizer_file("byte_bpe_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = text_counter(path)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).fill_null("")
            sizes = pc.binary_length(texts).cast(pa.int64())
            counts = pa.array([count(t.as_py()) for t in texts], pa.int64())
            yield pa.record_batch([ids, sizes, counts], names=[id_col, "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col), F.col(text_col)), run,
                       f"`{id_col}` {kind}, n_bytes long, n_tokens long")
