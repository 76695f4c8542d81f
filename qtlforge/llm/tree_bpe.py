"""Byte-level byte-pair encoding by tree reduction.

Two texts' tokens can be joined without encoding the whole text again: only tokens near
the border may change.  A word is therefore halved down to single tokens, and the halves'
tokens are joined on the way up.  At each border a window of tokens is encoded
anew and grows until its outer neighbours are sure to stay.

A neighbour stays if merging its text together with the window's outermost token
gives just these two.  This is enough for the whole text: merges within tokens don't depend
on what lies beyond them, so the first merge across any border would also occur
where the two tokens at that border stand alone.

Decoding joins the tokens' bytes pairwise up the same kind of tree.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMEMBERED = 400_000  # Words, pairs and windows that a task keeps; it starts anew beyond that.
SLICE = 256  # Texts turned into Python strings at a time.
PIECES = 64  # Tokens at the lowest level of the decoding tree.


@cache
def word_patterns() -> tuple[str, str]:
    """The pattern of words: letters, numbers or other marks with a space before them, or white space.

    Versions of Unicode differ in their newest letters, so the members of
    each class are those that the token library itself knows.  The first pattern is for
    any text, the second and faster one for texts of code points below 2 ** 16.
    """
    every = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    single = {bytes([i]): i for i in range(256)} | {b"aa": 256}

    def members(kind: str) -> np.ndarray:
        only = tiktoken.Encoding(kind, pat_str=f"{kind}+", mergeable_ranks=single, special_tokens={})
        return np.array([ord(c) for c in bytes(only.encode_ordinary(every)).decode()])

    classes = [members(kind) for kind in (r"\p{L}", r"\p{N}", r"\s")]
    return _pattern(classes), _pattern([codes[codes < 1 << 16] for codes in classes])


def _pattern(classes: list[np.ndarray]) -> str:
    runs = ([codes[[0, -1]] for codes in np.split(c, np.flatnonzero(np.diff(c) > 1) + 1)] for c in classes)
    letter, number, space = ("".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in r) for r in runs)
    return f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"


@dataclass
class Ranks:
    """A vocabulary: every token's bytes with its id, which is also its merge's rank."""

    ids: dict[bytes, int]
    patterns: tuple[str, str]

    @classmethod
    def read(cls, path: str) -> Ranks:
        """Read a file with a token in base64 and its rank on each line."""
        with open(path, "rb") as file:
            pairs = (line.split() for line in file if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs}, word_patterns())


class Encoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, ranks: Ranks):
        self.ids = ranks.ids
        self.texts = {i: t for t, i in ranks.ids.items()}
        self.words, self.short_words = map(re.compile, ranks.patterns)
        self.beyond = re.compile("[\U00010000-\U0010ffff]")
        self.known: dict[str, bytes] = {}
        self.windows: dict[bytes, list[int]] = {}

    def merged(self, text: bytes) -> list[int]:
        """Tokens of a few bytes, by merging the pair of the lowest rank until there is none."""
        if (found := self.windows.get(text)) is not None:
            return found
        parts, none = [text[i : i + 1] for i in range(len(text))], len(self.ids) << 8
        while len(parts) > 1:
            ranks = [self.ids.get(a + b, none) for a, b in zip(parts, parts[1:])]
            if (least := min(ranks)) == none:
                break
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(self.windows) > REMEMBERED:
            self.windows.clear()
        found = self.windows[text] = [self.ids[p] for p in parts]
        return found

    def stays(self, a: int, b: int) -> bool:
        """Whether no merge crosses the border of two tokens."""
        return self.merged(self.texts[a] + self.texts[b]) == [a, b]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of two texts together, from the tokens of each."""
        out = left.copy()
        for i, token in enumerate(right):
            if self.stays(out[-1], token):
                out += right[i:]
                break
            # The border moves on by a token; the window grows back until what lies before it stays.
            size = 1
            while True:
                window = self.merged(b"".join(self.texts[t] for t in out[-size:]) + self.texts[token])
                if size >= len(out) or self.stays(out[-size - 1], window[0]):
                    break
                size *= 2
            out[-size:] = window
        return out

    def encode_word(self, word: bytes) -> list[int]:
        """Tokens of one word, from those of its halves."""
        token = self.ids.get(word)
        if token is not None and self.merged(word) == [token]:
            return [token]
        half = len(word) // 2
        return self.join(self.encode_word(word[:half]), self.encode_word(word[half:]))

    def _word(self, word: str) -> bytes:
        spelled = word.encode()
        # The library takes a word that is a token as it is, also where merges would not lead there.
        whole = self.ids.get(spelled)
        ids = np.array(self.encode_word(spelled) if whole is None else [whole], "<u4").tobytes()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(word) < 64:
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        known, words = self.known, self.words if self.beyond.search(text) else self.short_words
        return np.frombuffer(b"".join([known.get(w) or self._word(w) for w in words.findall(text)]), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        parts = [self.texts[i] for i in ids.tolist()]
        parts = [b"".join(parts[k : k + PIECES]) for k in range(0, len(parts), PIECES)]
        while len(parts) > 1:
            parts = [a + b for a, b in itertools.zip_longest(parts[::2], parts[1::2], fillvalue=b"")]
        return parts[0] if parts else b""


def encoded(docs: DataFrame, ranks: Ranks, key: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode every whole text, and decode its tokens again.

    Returns the key, ``n_tokens``, ``ids`` (unless ``with_ids`` is false),
    ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (of the decoded bytes).  A null text is an empty one, with no
    tokens.  Text that looks like a special token is ordinary text.  Each row stands alone,
    so repeated rows and null keys come back as they are; other columns are not read.
    """
    tables = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tables.value)
        for whole in batches:
            for k in range(0, len(whole), SLICE):
                batch = whole.slice(k, SLICE)
                found = [encoder.encode(value.as_py() or "") for value in batch.column(1)]
                columns = {"key": batch.column(0), "n_tokens": pa.array(map(len, found), pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array([ids.view(np.int32) for ids in found], pa.list_(pa.int32()))
                columns["ids_sha256"] = pa.array([hashlib.sha256(ids).hexdigest() for ids in found], pa.string())
                columns["decoded_sha256"] = pa.array([hashlib.sha256(encoder.decode(ids)).hexdigest() for ids in found], pa.string())
                yield pa.record_batch(columns)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, {'ids array<int>, ' if with_ids else ''}ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)
