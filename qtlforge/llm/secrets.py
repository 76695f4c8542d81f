"""Secrets in texts, by fixed patterns and a linear-chain conditional random field.

The patterns find assigned passwords, access keys and long hexadecimal strings.  The random
field looks at every other string that does not read like a word: it tags the tokens around
it as the beginning of a secret, its inside or outside, from their shape, the words next to
them and what the whole text looks like.  Viterbi's algorithm gives the best tags.

Nobody has labelled secrets, so the field is trained on what the patterns find in a
bounded sample of passages, with numpy.  Those passages come again with random strings of
other alphabets in the secrets' places, mostly without a name, since the patterns find few forms of secrets.  Now
and then the words around are hidden, so that the field learns to tell secrets by their shape too.
"""

from __future__ import annotations

import math
import random
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtlforge.llm.spans import SPANS, SPANS_ARROW, Taken

KINDS = ("assign", "access", "hex", "secret")
SLICE = 256  # Texts turned into Python strings at a time.
PASSAGES = 4000  # Passages trained on.
SHOWN = 0.3  # Share of tokens that training sees with the words around them.
UNNAMED = 0.7  # Share of the other forms of secrets that stand without a name.
FORMS = 5  # Times that a passage with secrets comes again with others.
AROUND = 48  # Characters on each side of a string that belong to its passage.
LONGEST = 2400  # Characters of a passage that training looks at together,
TOGETHER = 128  # and tokens; longer ones are cut.
BITS = 14  # Features are hashed to 2**BITS weights for each tag.
OUTSIDE, BEGIN, INSIDE = range(3)

_ASSIGN = re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SIGN = re.compile(r"[:=]")
_STRING = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
_NO_WORD = re.compile(r"[0-9+/_=]|[a-z][A-Z]|[A-Za-z]{16}")
_PART = frozenset(string.ascii_letters + string.digits + "+/_.=-")
_RUNS = re.compile(r"[A-Z]+|[a-z]+|[0-9]+")
# What generated keys and passwords are made of.
ALPHABETS = (string.ascii_letters, string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "_-", string.ascii_uppercase + string.digits)
_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]+|[^\sA-Za-z0-9+/_.=-]+")


def values(text: str) -> list[tuple[int, int]]:
    """Where the secrets themselves lie in what the patterns find, without the names before them."""
    named = {m.start(): m.start(1) for m in _ASSIGN.finditer(text)} if _SIGN.search(text) else {}
    return [(named[a] if KINDS[kind] == "assign" else a, b) for a, kind, b in base_spans(text)]


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every match of the fixed patterns."""
    out = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if _SIGN.search(text):
        out += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        out += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return sorted(out)


def strings(text: str) -> Iterator[tuple[int, int]]:
    """Strings of 8 or more letters, digits and ``+/_.=-`` that do not read like words.

    They hold a digit, one of ``+/_=``, a capital after a small letter, or 16 letters in a row.
    """
    return (m.span() for m in _STRING.finditer(text) if _NO_WORD.search(m[0]))


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text around its strings; near ones are one passage."""
    now = None
    for start, end in strings(text):
        start, end = max(0, start - AROUND), min(len(text), end + AROUND)
        if now and start <= now[1]:
            now = now[0], end
        else:
            if now:
                yield now
            now = start, end
    if now:
        yield now


def look(text: str) -> tuple[int, int]:
    """Features of the whole text: how much of it assigns values, and how long it is."""
    signs = text.count("=") + text.count("{") + text.count(";")
    return min(4, signs * 200 // (len(text) + 1)), min(4, len(text).bit_length() // 4)


def _shape(token: str) -> list[str]:
    if token[0] not in _PART:
        return ["sign " + token[:3]]
    n, counts = len(token), Counter(token)
    size = sum(counts.values())
    entropy = -sum(c / size * math.log2(c / size) for c in counts.values())
    classes = "".join(k for k, f in (("U", str.isupper), ("l", str.islower), ("d", str.isdigit)) if any(map(f, counts)))
    marks = "".join(sorted(c for c in counts if c in "+/_.=-"))
    return [f"kind {classes}{marks}", f"kind {classes} {min(n // 4, 10)}", f"runs {len(_RUNS.findall(token)) * 8 // n}", f"entropy {int(entropy * 2)}", f"digits {sum(counts[c] for c in '0123456789') * 4 // size} {classes}"]


def token_features(tokens: list[str], seen: tuple[int, int]) -> np.ndarray:
    """Numbers of the features of every token: 5 of its shape, 4 words around, 2 of the text."""
    out = np.zeros((len(tokens), 11), np.int32)
    plain = ["", "", *(t.lower() if len(t) < 12 else "*" for t in tokens), "", ""]
    for i, token in enumerate(tokens):
        names = _shape(token)
        names += [""] * (5 - len(names))
        names += [f"{k} {plain[i + 2 + k]}" for k in (-2, -1, 1, 2)]
        names += [f"signs {seen[0]} {names[0]}", f"size {seen[1]}"]
        out[i] = [zlib.crc32(f"{k}{n}".encode()) & ((1 << BITS) - 1) for k, n in enumerate(names)]
    return out


@dataclass
class Tagger:
    """Weights of features by tag, and of each tag after each other one."""

    weights: np.ndarray
    steps: np.ndarray

    def tags(self, features: np.ndarray) -> list[int]:
        """The best tags of one passage (Viterbi)."""
        scores = self.weights[features].sum(1)
        best, back = scores[0] + [0, 0, -1e9], []
        for s in scores[1:]:
            ways = best[:, None] + self.steps
            back.append(ways.argmax(0))
            best = ways.max(0) + s
        out = [int(best.argmax())]
        for b in reversed(back):
            out.append(int(b[out[-1]]))
        return out[::-1]


def fit_tagger(sequences: list[tuple[np.ndarray, np.ndarray]], turns: int = 80, seed: int = 3) -> Tagger:
    """Train on (features, tags) of passages by the gradient of their likelihood."""
    steps = np.zeros((3, 3))
    steps[OUTSIDE, INSIDE] = -1e9  # an inside follows a beginning or an inside
    weights = np.zeros((1 << BITS, 3))
    if not any((tags > 0).any() for _, tags in sequences):
        weights[:, BEGIN:] = -1.0
        return Tagger(weights, steps)
    random, n = np.random.default_rng(seed), len(sequences)
    width = max(len(t) for _, t in sequences)
    features = np.zeros((n, width, 11), np.int32)
    gold, real = np.zeros((n, width), int), np.zeros((n, width), bool)
    for i, (f, t) in enumerate(sequences):
        features[i, : len(t)], gold[i, : len(t)], real[i, : len(t)] = f, t, True
    tied = real[:, 1:]
    speed, speed_steps = np.full_like(weights, 1e-8), np.full_like(steps, 1e-6)
    wanted = np.zeros((3, 3))
    np.add.at(wanted, (gold[:, :-1][tied], gold[:, 1:][tied]), 1)
    for _ in range(turns):
        shown = np.ones((n, width, 11))
        shown[:, :, 5:9] = random.random((n, width, 1)) < SHOWN
        scores = (weights[features] * shown[..., None]).sum(2)
        scores[:, 0, INSIDE] = -1e9
        ahead = [scores[:, 0]]
        for k in range(1, width):
            ways = np.logaddexp.reduce(ahead[-1][:, :, None] + steps, axis=1) + scores[:, k]
            ahead.append(np.where(real[:, k, None], ways, ahead[-1]))
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        behind, expected = np.zeros((n, 3)), np.zeros((3, 3))
        error = np.zeros((n, width, 3))
        for k in range(width - 1, -1, -1):
            error[:, k] = np.exp(np.clip(ahead[k] + behind - total[:, None], -700, 0)) * real[:, k, None]
            if k:
                after = (scores[:, k] + behind)[:, None, :] + steps
                both = np.exp(np.clip(ahead[k - 1][:, :, None] + after - total[:, None, None], -700, 0))
                expected += both[real[:, k]].sum(0)
                behind = np.where(real[:, k, None], np.logaddexp.reduce(after, axis=2), behind)
        i, j = np.nonzero(real)
        error[i, j, gold[i, j]] -= 1
        for tag in range(3):
            pull = (error[..., tag, None] * shown)[real].ravel()
            change = np.bincount(features[real].ravel(), pull, 1 << BITS) / n + 1e-5 * weights[:, tag]
            speed[:, tag] += change**2
            weights[:, tag] -= 0.3 * change / np.sqrt(speed[:, tag])
        change = (expected - wanted) / n
        speed_steps += change**2
        change = 0.3 * change / np.sqrt(speed_steps)
        change[OUTSIDE, INSIDE] = 0
        steps -= change
    return Tagger(weights.astype(np.float32), steps)


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for whole in batches:
        for k in range(0, len(whole), SLICE):
            batch = whole.slice(k, SLICE)
            yield batch, [t or "" for t in batch.column(column).to_pylist()]


def _tokens(text: str, start: int, end: int) -> tuple[list[str], list[tuple[int, int]]]:
    found = list(_TOKEN.finditer(text, start, end))
    return [m[0] for m in found], [m.span() for m in found]


def in_other_forms(part: str, spans: list[tuple[int, int]], draw: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """A passage with random strings of one alphabet in its secrets' places, and where they lie.

    Mostly the names before the secrets go too, as in ``password=``.
    """
    alphabet, out, places, last = draw.choice(ALPHABETS), "", [], 0
    names = {m.start(1): m.start() for m in _ASSIGN.finditer(part)} if draw.random() < UNNAMED else {}
    for a, b in spans:
        out += part[last : names.get(a, a)]
        places.append((len(out), len(out) + draw.randint(12, 48)))
        out += "".join(draw.choices(alphabet, k=places[-1][1] - places[-1][0]))
        last = b
    return out + part[last:], places


def learn_secrets(docs: DataFrame, text: str = "text", rows: int = PASSAGES) -> Tagger:
    """Train on at most ``rows`` passages of all texts, picked by a hash.

    Half of them hold a secret, other forms of the same passages counted.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _texts(batches, 0):
            out = []
            for t in texts:
                base, seen = None, None
                pieces = ((a, min(a + LONGEST, end)) for start, end in passages(t) for a in range(start, end, LONGEST))
                for start, end in pieces:
                    if base is None:
                        base, seen = Taken(values(t)), look(t)
                    inner = [(max(a, start) - start, min(b, end) - start) for a, b in base.overlapping(start, end)]
                    out.append((t[start:end], [x for s in inner for x in s], *seen))
            if out:
                part, inner, signs, size = zip(*out)
                yield pa.record_batch({"part": pa.array(part), "inner": pa.array(inner, pa.list_(pa.int32())), "signs": pa.array(signs, pa.int32()), "size": pa.array(size, pa.int32())})

    found = docs.select(text).mapInArrow(cut, "part string, inner array<int>, signs int, size int").dropDuplicates(["part"])
    order = F.xxhash64("part"), F.col("part")
    shares = {"size(inner) > 0": rows // 2 // (1 + FORMS), "size(inner) = 0": rows // 2}
    picked = [r for some, most in shares.items() for r in found.where(some).orderBy(*order).limit(most).collect()]
    sequences, draw = [], random.Random(3)
    for r in picked:
        spans = list(zip(r.inner[::2], r.inner[1::2]))
        forms = [(r.part, spans), *(in_other_forms(r.part, spans, draw) for _ in range(FORMS if spans else 0))]
        for part, spans in forms:
            tokens, places = _tokens(part, 0, len(part))
            tags, last = np.zeros(len(tokens), int), None
            for i, (a, b) in enumerate(places):
                own = any(x < b and a < y for x, y in spans) and b - a >= 6 and tokens[i][0] in _PART
                tags[i] = (INSIDE if last == i - 1 else BEGIN) if own else OUTSIDE
                last = i if own else last
            features = token_features(tokens, (r.signs, r["size"]))
            for k in range(0, len(tokens), TOGETHER):
                own = tags[k : k + TOGETHER]
                own[0] = BEGIN if own[0] == INSIDE else own[0]
                sequences.append((features[k : k + TOGETHER], own))
    return fit_tagger(sequences)


def secrets(docs: DataFrame, tagger: Tagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans) for every row: secrets in its whole text.

    Spans of the kind ``secret`` come from the tagger, where no pattern matched.  A null
    text is an empty one, without spans.  Repeated rows and null keys come back as they
    are; other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tagger)

    def spans_of(t: str) -> list[tuple[int, int, int, bool]]:
        base = base_spans(t)
        taken, out = Taken((a, b) for a, _, b in base), [(*s, True) for s in base]
        seen = None
        for start, end in passages(t):
            seen = seen or look(t)
            tokens, places = _tokens(t, start, end)
            now = None
            for (a, b), tag in [*zip(places, sent.value.tags(token_features(tokens, seen))), ((0, 0), OUTSIDE)]:
                if now and tag != INSIDE:
                    if taken.free(*now):
                        out.append((now[0], 3, now[1], False))
                    now = None
                if tag != OUTSIDE:
                    now = (now[0] if now else a), b
        return sorted(out)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches, 1):
            found = [[{"kind": KINDS[k], "start": a, "end": b, "base": base} for a, k, b, base in spans_of(t)] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, SPANS_ARROW)], ["key", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(find, f"key {kind}, spans {SPANS}").toDF(key, "spans")
