"""Byte-pair encoding by backtracking over longest token matches.

Merging pairs by rank takes time that grows faster than a word.  This encoder walks
the word once: an Aho-Corasick automaton gives the longest token at every place, and
a token is taken if it is compatible with the one before, that is, if merging
the two tokens' text would give just these two.  Otherwise the next shorter token is
tried, and where none fits, the token before is taken back.  Places that failed
are marked, so that each is tried once.  The result equals merging by rank.

Decoding copies each token's text out of one long byte string by its offsets.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END = "\n"  # Marks the end of a word; byte-level symbols never use it.
REMEMBERED = 400_000  # Words whose encoding a task keeps; it starts anew beyond that.
SLICE = 256  # Texts turned into Python strings at a time.


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols, extra = {b: chr(b) for b in plain}, 256
    for b in range(256):
        if b not in symbols:
            symbols[b] = chr(extra)
            extra += 1
    return [symbols[b] for b in range(256)]


@dataclass
class Vocabulary:
    """The tables of one vocabulary; ids of merged tokens follow the merges' order."""

    source: str
    ids: dict[str, int]  # by text, a word's end written as END
    texts: list[str]
    split: dict[int, tuple[int, int]]  # the two tokens that each merged token comes from
    merged: dict[tuple[int, int], int]
    shorter: dict[int, int]  # the longest other token that each token starts with
    special: dict[str, int]
    suffix: str

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a ``tokenizers`` JSON file with a byte-level BPE model of whole words."""
        with open(path, encoding="utf-8") as file:
            source = file.read()
        whole = json.loads(source)
        model, suffix = whole["model"], whole["model"].get("end_of_word_suffix") or ""
        special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        own = lambda t: t[: -len(suffix)] + END if suffix and t.endswith(suffix) else t
        vocabulary = model["vocab"]
        texts = [""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for text, i in [*vocabulary.items(), *special.items()]:
            texts[i] = text
        split, merged = {}, {}
        for pair in model["merges"]:
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b, ab = vocabulary[a], vocabulary[b], vocabulary[a + b]
            split[ab] = (a, b)
            merged[a, b] = ab
        ids = {own(t): i for t, i in vocabulary.items() if t not in special}
        shorter = {}
        for text, i in ids.items():
            for n in range(len(text) - 1, 0, -1):
                if (j := ids.get(text[:n])) is not None:
                    shorter[i] = j
                    break
        return cls(source, ids, texts, split, merged, shorter, special, suffix)


class Encoder:
    """Encodes and decodes texts with the tables of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        v = self.v = vocabulary
        self.sizes = {i: len(t) for t, i in v.ids.items()}
        self.matches = ahocorasick.Automaton()
        for text, i in v.ids.items():
            self.matches.add_word(text, (len(text) - 1, i))
        self.matches.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.pack = [struct.Struct(f"<{n}I").pack for n in range(32)]
        self.symbols = dict(enumerate(byte_symbols()))
        self.library: Tokenizer | None = None
        text = [t.encode() + b" " for t in v.texts]
        self.lengths = np.array([len(t) for t in text])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(text), np.uint8)
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(v.special, key=len, reverse=True))) + ")") if v.special else None
        # Letters and digits up to U+024F; what lies beyond, also in lower case, is left to the library's own rules.
        kinds = {k: "".join(re.escape(chr(c)) for c in range(0x250) if unicodedata.category(chr(c))[0] == k) for k in "LN"}
        self.words = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{kinds['L']}]+|[{kinds['N']}]|[^\\s{kinds['L']}{kinds['N']}]+")
        usual = [c for c in map(chr, range(0x250)) if (c.isprintable() or c in "\t\n\r") and max(c.lower()) < "ɐ"]
        self.unusual = re.compile(f"[^{''.join(map(re.escape, usual))}]")

    def fits(self, a: int, b: int) -> bool:
        """Whether merging the text of both tokens keeps the border between them.

        Both are undone from the last merge back.  If at any time the two tokens at
        the border have a merge that comes before the one just undone, it would
        have happened first and crossed the border.
        """
        x, y, limit, split = a, b, 1 << 60, self.v.split
        while True:
            if self.v.merged.get((x, y), limit) < limit:
                good = False
                break
            # Of equal merges the left one comes first, so the right one is undone first.
            if x in split and (y not in split or x > y):
                limit, x = x, split[x][1]
            elif y in split:
                limit, y = y + 1, split[y][0]
            else:
                good = True
                break
        if len(self.compatible) > 4 * REMEMBERED:
            self.compatible.clear()
        self.compatible[a, b] = good
        return good

    def encode_word(self, word: str) -> list[int]:
        """Tokens of one word in byte-level symbols."""
        word += END if self.v.suffix else ""
        if (whole := self.v.ids.get(word)) is not None:
            return [whole]
        size, sizes, compatible = len(word), self.sizes, self.compatible
        longest = [0] * size
        for end, (before, i) in self.matches.iter(word):
            longest[end - before] = i  # ends grow, so the longest comes last
        out: list[int] = []
        open_ = [True] * (size + 1)  # places not yet known to fail
        open_[size - 1] = not self.v.suffix  # the end mark is no token of its own
        at, last, token = 0, -1, longest[0]
        while True:
            end = at + sizes[token]
            if open_[end] and (last < 0 or (compatible[last, token] if (last, token) in compatible else self.fits(last, token))):
                out.append(token)
                if end == size:
                    return out
                at, last, token = end, token, longest[end]
            elif token in self.v.shorter:
                token = self.v.shorter[token]
            else:
                open_[at] = False
                token = out.pop()
                at -= sizes[token]
                last = out[-1] if out else -1

    def _pieces(self, text: str) -> Iterator[str]:
        """Words of a text in byte-level symbols, by the library's rules."""
        if self.library is None:
            self.library = Tokenizer.from_str(self.v.source)
        text = self.library.normalizer.normalize_str(text)
        for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text):
            yield word

    def _word(self, word: str, symbols: bool) -> bytes:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        spelled = word if symbols or word.isascii() else word.encode().decode("latin-1").translate(self.symbols)
        found = self.encode_word(spelled)
        ids = self.pack[len(found)](*found) if len(found) < len(self.pack) else np.array(found, "<u4").tobytes()
        if len(word) < 64:
            self.known[END + word if symbols else word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, special tokens written out in it included."""
        out: list[bytes] = []
        parts = self.specials.split(text) if self.specials and "<" in text else [text]
        for part in parts:
            if part in self.v.special:
                out.append(np.array([self.v.special[part]], "<u4").tobytes())
            elif self.unusual.search(part):
                out += [self.known.get(END + w) or self._word(w, True) for w in self._pieces(part)]
            else:
                known = self.known
                out += [known.get(w) or self._word(w, False) for w in self.words.findall(part.lower())]
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts with a space between them, in UTF-8."""
        parts = []
        for k in range(0, len(ids), 1 << 16):
            part = ids[k : k + (1 << 16)]
            sizes = self.lengths[part]
            places = np.repeat(self.offsets[part] - (np.cumsum(sizes) - sizes), sizes)
            places += np.arange(len(places))
            parts.append(self.letters[places].tobytes())
        return b"".join(parts)[:-1]


def encoded(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode every whole text, and decode its tokens again.

    Returns the key, ``n_tokens``, ``ids`` (unless ``with_ids`` is false),
    ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (of the decoded text in UTF-8).  A null text is an empty
    one, with no tokens.  Each row stands alone, so repeated rows and null keys
    come back as they are; other columns are not read.
    """
    tables = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tables.value)
        for whole in batches:
            for k in range(0, len(whole), SLICE):
                batch = whole.slice(k, SLICE)
                rows = []
                for value in batch.column(1):
                    ids = encoder.encode(value.as_py() or "")
                    digest = hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()
                    rows.append((len(ids), ids.view(np.int32) if with_ids else None, *digest))
                n, ids, one, two = zip(*rows)
                out = {"key": batch.column(0), "n_tokens": pa.array(n, pa.int64()), "ids": pa.array(ids, pa.list_(pa.int32())), "ids_sha256": pa.array(one), "decoded_sha256": pa.array(two)}
                yield pa.record_batch(out if with_ids else {k: v for k, v in out.items() if k != "ids"})

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, {'ids array<int>, ' if with_ids else ''}ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)
