"""Finding credentials and other random strings in whole texts.

Three fixed patterns find assignments, access keys and hexadecimal strings.
A token-efficiency test adds what no pattern names: ordinary words and
identifiers compress to few tokens, random strings do not, so a string with
few characters per token is suspicious.  Digests of the usual lengths,
UUIDs and names made of plain words and numbers are left out.  A single long
word in one case is left out only if it compresses better than random letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.batches import map_batches, tokenizer_file
from feedforge.llm.vocabulary import encoding

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# A run of key characters; the lookahead asks for a letter in it.
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}")
_DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                     r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})\Z", re.IGNORECASE)
# Words or numbers joined by separators (snake_case, kebab-case, paths, dates), and dates with a time.
_IDENTIFIER = re.compile(r"(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})(?:[-_/=+]+|\Z))+\Z"
                         r"|[0-9]{4}-?[0-9]{2}-?[0-9]{2}T[0-9]{2,6}Z?\Z")
_LONG_WORD = re.compile(r"(?:[A-Z]?[a-z]{17,}|[A-Z]{18,})\Z")


def find_secrets(text: str, encode, least_efficiency: float = 2.4,
                 least_of_word: float = 1.9) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of every secret, in that order.

    ``encode`` gives the tokens of a string.  A string counts as random when
    it has fewer than ``least_efficiency`` characters per token, or a long word in one
    case fewer than ``least_of_word``, and no pattern's match overlaps it.
    """
    spans = []
    folded = text.lower()
    if any(word in folded for word in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known, passed, reach = sorted(spans), 0, 0
    for m in _LONG.finditer(text):
        string, start, end = m.group(), m.start(), m.end()
        while passed < len(known) and known[passed][0] < end:
            reach = max(reach, known[passed][2])
            passed += 1
        if reach > start or _DIGEST.match(string):
            continue
        least = least_efficiency
        if _IDENTIFIER.match(string):
            if not _LONG_WORD.match(string):
                continue
            least = least_of_word
        if len(string) < least * len(encode(string)):
            spans.append((start, 3, end))
    return sorted(spans)


def scan_secrets(docs: DataFrame, ranks_file: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each row's id and ``spans``: array of (kind, start, end) in code points, end exclusive.

    Spans are ordered by start, then kind.  A null text has no spans; repeated
    rows are scanned each.
    """
    path = ranks_file or tokenizer_file("byte_bpe_50k.tiktoken")
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(path).encode_ordinary
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(text.as_py() or "", encode)]
                     for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(span))], names=[id_col, "spans"])

    return map_batches(docs.select(F.col(id_col), F.col(text_col)), run,
                       f"`{id_col}` {kind}, spans array<struct<kind:string,start:int,end:int>>")


def mask_rows(docs: DataFrame, mask: str, ranks_file: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; a null text stays null."""
    path = ranks_file or tokenizer_file("byte_bpe_50k.tiktoken")
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(path).encode_ordinary
        for batch in batches:
            texts = (text.as_py() for text in batch.column(place))
            masked = [masked_text(text, find_secrets(text or "", encode), mask) for text in texts]
            yield batch.set_column(place, text_col, pa.array(masked, pa.string()))

    return map_batches(docs, run, docs.schema)


def masked_text(text: str | None, spans: list[tuple[int, int, int]], mask: str) -> str | None:
    """``text`` with each run of overlapping spans replaced by ``mask``."""
    if not spans:
        return text
    out, done = [], 0
    for start, _, end in spans:
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join(out) + text[done:]
