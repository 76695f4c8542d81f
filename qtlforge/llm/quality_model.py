"""Text quality by supervised subword embeddings.

Every word, pair of neighbouring words and run of 3 or 4 bytes of a text is hashed to
one of a fixed number of learned vectors.  A text is the average of its vectors,
and a softmax layer over it gives the probability that the text is good.  Vectors
and layer are trained together by stochastic gradient descent in numpy, on a
bounded sample of labelled texts.

Since average and layer are linear up to the softmax, scoring needs only one
number for each vector, so that the model sent to the tasks is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtlforge.llm.words import PIECE, groups, mix, text_bytes, word_hashes

BITS = 18  # The model has 2**BITS vectors.
WIDTH = 8
TRAINING_ROWS = 6000
EPOCHS = 4
# The average is scaled up before the softmax, as single features are a small part of it.
GAIN = 30.0
RATE = 0.5
_AGAIN = np.uint64(1)  # The one feature of every word that repeats the word before it.


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the vectors that some texts use, and the text of each use."""
    shift = np.uint64(64 - BITS)
    words, ends = word_hashes(data, bounds)
    text_of_word = np.repeat(np.arange(len(bounds) - 1), np.diff(ends))
    together = text_of_word[1:] == text_of_word[:-1]
    pairs = mix(words[1:] * np.uint64(3) + words[:-1])
    pairs[words[1:] == words[:-1]] = _AGAIN << shift
    found, of = [words >> shift, pairs[together] >> shift], [text_of_word, text_of_word[1:][together]]
    letters = data.astype(np.uint32)
    text_of_letter = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    for n in (3, 4):
        if len(letters) < n:
            continue
        grams = np.full(len(letters) - n + 1, n, np.uint32)
        for k in range(n):
            grams = grams * np.uint32(257) + letters[k : len(letters) - n + 1 + k]
        inside = text_of_letter[n - 1 :] == text_of_letter[: len(grams)]
        found.append((grams * np.uint32(2654435761) >> np.uint32(32 - BITS))[inside])
        of.append(text_of_letter[: len(grams)][inside])
    return np.concatenate([x.astype(np.int32) for x in found]), np.concatenate([x.astype(np.int32) for x in of])


@dataclass
class QualityModel:
    """What scoring needs: each vector's part in the log-odds, and their start."""

    parts: np.ndarray
    start: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability that each text of an Arrow string column is good."""
        data, bounds = text_bytes(column)
        out = []
        for a, b in groups(bounds):
            total, uses = np.zeros(b - a), np.zeros(b - a)
            # A long text stands alone in its group and is summed up in parts.
            for at in range(bounds[a], max(bounds[b], bounds[a] + 1), 2 * PIECE):
                end = min(bounds[b], at + 2 * PIECE)
                inner = bounds[a : b + 1] - at if b - a > 1 else np.array([0, end - at])
                numbers, of = features(data[at:end], inner)
                total += np.bincount(of, self.parts[numbers], b - a)
                uses += np.bincount(of, minlength=b - a)
            out.append(self.start + GAIN * total / np.maximum(uses, 1))
        odds = np.concatenate(out) if out else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(texts: pa.Array, good: np.ndarray, seed: int = 1) -> QualityModel:
    """Fit the vectors and the softmax layer to labelled texts (0: bad, 1: good)."""
    share = (good.sum() + 1) / (len(good) + 2)
    start = float(np.log(share / (1 - share)))
    if len(set(good.tolist())) < 2:
        return QualityModel(np.zeros(1 << BITS, np.float32), start)
    data, bounds = text_bytes(texts)
    rows = []
    for i in range(len(good)):
        numbers, _ = features(data[bounds[i] : bounds[i + 1]], np.array([0, bounds[i + 1] - bounds[i]]))
        own, times = np.unique(numbers, return_counts=True)
        rows.append((own, (GAIN * times / max(len(numbers), 1)).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.01, (1 << BITS, WIDTH)).astype(np.float32)
    layer = random.normal(0, 0.5, (WIDTH, 2)).astype(np.float32)
    base = np.array([0, start], np.float32)
    steps = EPOCHS * len(rows)
    for step in range(steps):
        if step % len(rows) == 0:
            order = random.permutation(len(rows))
        i = order[step % len(rows)]
        own, weights = rows[i]
        rate = np.float32(RATE * (1 - step / steps))
        mean = weights @ vectors[own]
        odds = mean @ layer + base
        wrong = np.exp(odds - odds.max())
        wrong /= wrong.sum()
        wrong[good[i]] -= 1
        back = layer @ wrong
        layer -= rate * np.float32(0.1) * np.outer(mean, wrong)
        base -= rate * np.float32(0.1) * wrong
        vectors[own] -= (rate * weights)[:, None] * back
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(base[1] - base[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most ``rows`` labelled texts, picked by a hash of their keys.

    Labels other than 0 and 1 are left out, as are labels without a text.  With no
    labels, or one kind only, every text gets the same score.
    """
    picked = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("long").alias("label")).dropDuplicates(["key"])
    picked = picked.orderBy(F.xxhash64("key"), "key").limit(rows)
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(picked), "key").toArrow().sort_by("key")
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy())


def scored(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text", name: str = "score") -> DataFrame:
    """(key, score) for every row: the probability from 0 to 1 that the whole text is good.

    A null text is scored as an empty one, which gets the score of a text without
    any features.  Repeated rows and null keys come back as they are.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sent.value.scores(batch.column(1)))], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, score double").toDF(key, name)


def good_texts(docs: DataFrame, model: QualityModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores ``least`` or more."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sent.value.scores(batch.column(place)) >= least))

    return docs.mapInArrow(run, docs.schema)
