"""Personal data in texts by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.  Looser
patterns find further candidates: addresses written out with "(at)", phone numbers
without a country code, cards next to other digits, and names.  Nobody has labelled
these, so several labelers vote on every candidate: its form, a checksum, word lists, and
the words around it.  Expectation-maximisation over all votes of the corpus estimates how
far each labeler can be trusted and how likely each candidate is personal.  A logistic
span classifier is trained on that and decides which candidates become spans.

The votes are counted by their pattern, so what is fitted is a small table whose size
depends on the number of labelers and features, not on the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtlforge.llm.spans import SPANS, SPANS_ARROW, Taken

KINDS = ("email", "ip", "card", "phone", "name")
SLICE = 256  # Texts turned into Python strings at a time.

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A start inside a run of digits can't match where the run's start doesn't.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_AT = re.compile(r"[(\[]at", re.I)
_WRITTEN_AT = re.compile(r" ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)+", re.I)
_LOCAL_PHONE = re.compile(r"(?<![0-9.+-])\(?[0-9]{3,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-])")
_CARD_GROUPS = re.compile(r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])")
# Common given names and titles, in several languages.
GIVEN_NAMES = (
    "Alexander Alice Andrea Andrew Anna Antonio Barbara Carlos Carmen Charles Christian Claire Daniel David Elena Elizabeth Emily Emma Francisco George "
    "Hans Isabel James Javier Jean Jennifer Johann John Jose Julia Karl Laura Linda Louis Lucia Manuel Maria Marie Martin Mary Michael Miguel Nicolas "
    "Patricia Paul Peter Philippe Pierre Richard Robert Sarah Sofia Sophie Stefan Susan Thomas William"
).split()
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora".split()
_NAME = re.compile(rf"\b(?:(?:{'|'.join(TITLES)})\.? (?:[A-Z][a-zà-ÿ]+ )?|(?:{'|'.join(GIVEN_NAMES)}) )[A-Z][a-zà-ÿ]+\b")
TOP_DOMAINS = frozenset("com org net edu gov mil int info biz io co uk de fr es it nl eu ch at us ca au jp br in".split())
# Words that speak for or against each kind when they stand just before a candidate.
FOR = {
    "email": re.compile(r"mail|contact|write to|reach", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|master|amex|credit", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax|contact", re.I),
    "name": re.compile(r"name|author|by|dear|signed|contact", re.I),
}
AGAINST = re.compile(r"version|release|isbn|issn|page|section|chapter|order|item|invoice|ticket|example|street|avenue|saint|\bno\.", re.I)
LABELERS = ("form", "checksum", "list", "before", "after")
BEFORE, AFTER = 24, 8


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def _local_start(text: str, at: int, least: int) -> int:
    while at > least and text[at - 1] in _LOCAL:
        at -= 1
    return at


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every match of the fixed patterns."""
    out, done = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = _local_start(text, m.start(), done)
            if start < m.start():
                out.append((start, 0, m.end()))
                done = m.end()
    if _DIGIT.search(text):
        # Leading zeros and very long parts are compared as text, not as numbers.
        small = lambda part: len(part := part.lstrip("0")) < 3 or len(part) == 3 and part <= "255"
        out += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(small, m[0].split(".")))]
        out += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() < 38 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(out)


def candidates(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further spans that may be personal data, clear of the base ones and each other."""
    found = []
    if _AT.search(text):
        for m in _WRITTEN_AT.finditer(text):
            if (start := _local_start(text, m.start(), 0)) < m.start():
                found.append((start, 0, m.end()))
    if _DIGIT.search(text):
        found += [(m.start(), 2, m.end()) for m in _CARD_GROUPS.finditer(text)]
        found += [(m.start(), 3, m.end()) for m in _LOCAL_PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 12]
    found += [(m.start(), 4, m.end()) for m in _NAME.finditer(text)]
    out: list[tuple[int, int, int]] = []
    taken, at = Taken((a, b) for a, _, b in base), 0
    for start, kind, end in sorted(found):
        if start >= at and taken.free(start, end):
            out.append((start, kind, end))
            at = end
    return out


def observed(text: str, start: int, kind: int, end: int, base: bool) -> tuple[int, ...]:
    """The kind, every labeler's vote (1, -1, or 0 for none) and the span's features."""
    span, before, after = text[start:end], text[max(0, start - BEFORE) : start], text[end : end + AFTER]
    name, digits = KINDS[kind], _digits(span)
    check = 0
    if name == "card":
        check = 1 if luhn(digits) else -1
    elif digits and len(set(digits)) < 3 and len(digits) > 6:
        check = -1
    if name == "email":
        listed = 1 if span.rpartition(".")[2].strip(" )]").lower() in TOP_DOMAINS else -1
    elif name == "name":
        listed = int(any(w in GIVEN_NAMES for w in span.split()))
    else:
        listed = 0
    context = -1 if AGAINST.search(before) else int(bool(FOR[name].search(before)))
    behind = -1 if re.match(r"[0-9%$€/=_]|\.[0-9]", after) else 0
    form = int(base or name == "name" and span.split(" ")[0].rstrip(".") in TITLES or name == "phone" and span[0] == "(")
    features = min(len(span) // 8, 4), int(bool(re.match(r"[\s:;,(\"']|$", before[-1:]))), int(bool(re.match(r"[\s:;,.)\"']|$", after[:1])))
    return kind, form, check, listed, context, behind, *features


@dataclass
class SpanModel:
    """Patterns of observations that the span classifier accepts, and what it learned."""

    weights: np.ndarray
    trust: dict[str, tuple[float, float]]

    def accepts(self, seen: tuple[int, ...]) -> bool:
        return float(_inputs(np.array([seen])) @ self.weights) > 0


def _inputs(seen: np.ndarray) -> np.ndarray:
    """One-hot kind, the votes for and against, and the features, with a constant."""
    n = len(LABELERS)
    kinds = np.eye(len(KINDS))[seen[:, 0]]
    votes = seen[:, 1 : 1 + n]
    length = np.eye(5)[seen[:, 1 + n]]
    return np.hstack([kinds, votes > 0, votes < 0, length, seen[:, 2 + n :], np.ones((len(seen), 1))]).astype(float)


def fit_spans(seen: np.ndarray, times: np.ndarray, turns: int = 50) -> SpanModel:
    """Estimate the labelers' reliability from counted votes and train the classifier.

    ``seen`` has one row for each pattern of observations.  A labeler that votes on a
    personal span votes for it with a probability of its own, and likewise on other
    spans; both start from 0.8 right and a few made-up votes keep them there
    while there is little to learn from.
    """
    n, k = len(LABELERS), len(KINDS)
    right, false = np.full(n, 0.8), np.full(n, 0.2)
    prior = np.full(k, 0.5)
    if not len(seen):
        return SpanModel(np.r_[np.zeros(_inputs(np.zeros((1, 4 + n), int)).shape[1] - 1), -1.0], {})
    votes, kinds = seen[:, 1 : 1 + n], seen[:, 0]
    up, down = votes > 0, votes < 0
    for _ in range(turns):
        yes = np.log(prior[kinds]) + up @ np.log(right) + down @ np.log(1 - right)
        no = np.log(1 - prior[kinds]) + up @ np.log(false) + down @ np.log(1 - false)
        likely = 1 / (1 + np.exp(np.clip(no - yes, -50, 50)))
        w1, w0 = times * likely, times * (1 - likely)
        right = np.clip((w1 @ up + 8) / (w1 @ (up | down) + 10), 0.5, 0.99)
        false = np.clip((w0 @ up + 2) / (w0 @ (up | down) + 10), 0.01, 0.5)
        prior = np.clip((np.bincount(kinds, w1, k) + 2) / (np.bincount(kinds, times, k) + 4), 0.05, 0.95)
    x = _inputs(seen)
    weights = np.zeros(x.shape[1])
    share = np.sqrt(times) / np.sqrt(times).sum()  # so that one frequent pattern doesn't decide alone
    for _ in range(2000):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        weights -= 2.0 * (x.T @ (share * (guess - likely)) + 1e-4 * weights)
    return SpanModel(weights, dict(zip(LABELERS, zip(right.tolist(), false.tolist()))))


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for whole in batches:
        for k in range(0, len(whole), SLICE):
            batch = whole.slice(k, SLICE)
            yield batch, [t or "" for t in batch.column(column).to_pylist()]


def learn_spans(docs: DataFrame, text: str = "text") -> SpanModel:
    """Fit the model to the votes on all candidates in all texts."""
    names = ["kind", *LABELERS, "length", "clear_before", "clear_after"]

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for _, texts in _texts(batches, 0):
            for t in texts:
                base = base_spans(t)
                counts.update(observed(t, *s, True) for s in base)
                counts.update(observed(t, *s, False) for s in candidates(t, base))
        if counts:
            columns = [pa.array(c, pa.int32()) for c in zip(*counts)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(list(counts.values()), pa.int64())], [*names, "times"])

    counted = docs.select(text).mapInArrow(vote, ", ".join(f"{n} int" for n in names) + ", times long")
    table = counted.groupBy(*names).agg(F.sum("times").alias("times")).orderBy(*names).toArrow()
    seen = np.stack([table[n].to_numpy() for n in names], 1) if len(table) else np.zeros((0, len(names)), int)
    return fit_spans(seen, table["times"].to_numpy().astype(float))


def _spans(text: str, model: SpanModel, known: dict) -> list[tuple[int, int, int, bool]]:
    base = base_spans(text)
    out = [(*s, True) for s in base]
    for s in candidates(text, base):
        seen = observed(text, *s, False)
        if seen not in known:
            known[seen] = model.accepts(seen)
        if known[seen]:
            out.append((*s, False))
    return sorted(out)


def personal_data(docs: DataFrame, model: SpanModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans) for every row: personal data in its whole text.

    A null text is an empty one, without spans.  Repeated rows and null keys come back as
    they are; other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch, texts in _texts(batches, 1):
            found = [[{"kind": KINDS[k], "start": a, "end": b, "base": base} for a, k, b, base in _spans(t, sent.value, known)] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, SPANS_ARROW)], ["key", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(find, f"key {kind}, spans {SPANS}").toDF(key, "spans")


def without_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``<email>``.

    Where spans overlap, the first one's kind stands for all.  Null texts stay null.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch, texts in _texts(batches, place):
            out = []
            for t, is_null in zip(texts, batch.column(place).is_null().to_pylist()):
                parts, at = [], 0
                for a, k, b, _ in _spans(t, sent.value, known):
                    if a >= at:
                        parts += [t[at:a], f"<{KINDS[k]}>"]
                    at = max(at, b)
                out.append(None if is_null else "".join([*parts, t[at:]]))
            columns = batch.columns
            columns[place] = pa.array(out, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(hide, docs.schema)
