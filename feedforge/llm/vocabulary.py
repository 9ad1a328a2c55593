"""Byte-level BPE vocabularies and the pieces of text they encode separately."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import regex

# The split pattern of the byte-level vocabularies; each match is encoded alone.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

_space_then_space = re.compile(r" (?=\s|\Z)").search
_cut = re.compile(r" (?=\S)").split


def _members(kind: str, every: str) -> set[str]:
    """The characters of ``every`` that tiktoken's tables have in a Unicode class, such as ``\\p{L}``."""
    import tiktoken

    single_bytes = {bytes([b]): b for b in range(256)}
    # Its encoder drops what the pattern does not match, so the members are left.
    matched = tiktoken.Encoding("members", pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
    return set(matched.decode_bytes(matched.encode_ordinary(every)).decode())


@lru_cache(maxsize=1)
def word_splitter() -> Callable[[str], list[str]]:
    """A function that gives all matches of SPLIT in a text, exactly as tiktoken finds them.

    ``regex`` is fast, but follows another version of Unicode, so it takes
    some symbols for letters.  Where a text has such characters, others of the
    class that tiktoken sees stand in for them, and the text is cut at the same places.
    """
    every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
    stand_ins: dict[str, str] = {}
    for kind, member in ((r"\p{L}", "\u00aa"), (r"\p{N}", "\u00b2")):
        theirs = _members(kind, every)
        for char in theirs ^ set(regex.findall(kind, every)):
            if char in theirs:
                stand_ins[char] = member
            else:
                stand_ins.setdefault(char, "\u00a7")
    found, table, plain = regex.compile(SPLIT).findall, str.maketrans(stand_ins), frozenset(stand_ins).isdisjoint

    def split(text: str) -> list[str]:
        if text.isascii() or plain(text):
            return found(text)
        ends = np.cumsum([len(word) for word in found(text.translate(table))]).tolist()
        return [text[start:end] for start, end in zip([0, *ends], ends)]

    return split


@lru_cache(maxsize=4)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def encoding(path: str):
    """The tiktoken encoding of a rank file; END_OF_TEXT takes the first free id."""
    import tiktoken

    ranks = load_ranks(path)
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def stretches(text: str) -> list[str]:
    """``text`` cut before every space that a non-space follows.

    No match of SPLIT crosses such a place, so the stretches can be encoded
    separately.  All but the first lack their leading space.
    """
    return _cut(text) if _space_then_space(text) else text.split(" ")


class Memo(dict):
    """Remembered results for stretches of text; forgets all when ``limit`` is reached.

    ``fill`` gets the unknown stretches of one text and returns their results.
    """

    def __init__(self, fill: Callable[[list[str]], Iterable], limit: int = 300_000):
        super().__init__()
        self.fill, self.limit = fill, limit

    def of_text(self, text: str) -> list:
        """The results for the stretches of ``text``, in order."""
        first, *rest = stretches(text)
        keys = [first, *[" " + s for s in rest]] if len(rest) < 8 else [first, *map(" ".__add__, rest)]
        found = list(map(self.get, keys))
        if None in found:
            unknown = list(dict.fromkeys(k for k, v in zip(keys, found) if v is None))
            results = dict(zip(unknown, self.fill(unknown)))
            found = [results[k] if v is None else v for k, v in zip(keys, found)]
            if len(self) + len(results) > self.limit:
                self.clear()
            self.update(results)
        return found
