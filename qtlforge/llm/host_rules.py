"""Quality rules judged by host.

A few rules tell junk from prose, but each also fails some good documents.  How often
a host's documents fail says more.  Failures are summed up by host and each host's rate
is shrunk towards the rates of all hosts (an empirical beta prior), so that a host
with few documents isn't judged by chance.  The verdicts are joined back:

* nothing is kept of hosts where most documents fail;
* elsewhere, documents that fail a rule go, except that hosts which hardly ever fail
  are forgiven one rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtlforge.llm.storage import Workspace
from qtlforge.llm.words import groups, shingle_hashes, text_bytes, word_hashes

SYMBOLS = b"#*$%&|<>"
BAD_HOST, GOOD_HOST = 0.5, 0.01  # Shrunk failure rates.

# Junk by share of symbols, capitals or repeated lines, or by the words' mean length.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "capitals": "n_capitals > 0.5 * word_chars",
    "repeated_lines": "n_dup_lines > 2 and n_dup_lines > 0.3 * n_lines",
    "word_length": "word_chars < 2.5 * n_words or word_chars > 15 * n_words",
}

_SPACE = np.zeros(256, np.int64)
_SPACE[[9, 10, 11, 12, 13, 32]] = 1
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
# Bytes that begin a character other than white space.
_IS_LETTER = (np.arange(256) & 0xC0 != 0x80) & (_SPACE == 0)
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier one."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _repeated_words(words: np.ndarray) -> int:
    """Words in runs of three that the text has twice or more."""
    if len(words) < 4:
        return 0
    runs = shingle_hashes(words, 3)
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    often = order[np.r_[False, same] | np.r_[same, False]]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[often + k] = True
    return int(covered.sum())


def text_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """What the rules look at, counted over every whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(2))
            out = np.zeros((len(_COUNTS), len(batch)), np.int64)
            for a, b in groups(bounds):
                part, inner = data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
                words, ends = word_hashes(part, inner)
                out[0, a:b] = np.diff(ends)
                for row, kind in ((1, _IS_LETTER), (2, _IS_SYMBOL), (3, _IS_CAPITAL)):
                    out[row, a:b] = np.diff(np.r_[0, np.cumsum(kind[part])][inner])
                for i in range(b - a):
                    out[4:6, a + i] = _lines(part[inner[i] : inner[i + 1]].tobytes())
                    out[6, a + i] = _repeated_words(words[ends[i] : ends[i + 1]])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, out)], ["key", "host", *_COUNTS])

    rows = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.col(text).alias("text"))
    kinds = [f"{n} {rows.schema[n].dataType.simpleString()}" for n in ("key", "host")]
    return rows.mapInArrow(count, ", ".join([*kinds, *(f"{c} long" for c in _COUNTS)]))


def shrunk_rates(hosts: DataFrame) -> DataFrame:
    """(host, rate) from (host, documents, failed), with a beta prior fitted to all hosts.

    The prior has the mean of all documents and, as far as the hosts' rates spread
    more than chance explains, their spread.
    """
    share = F.col("failed") / F.col("documents")
    mean = hosts.agg(F.sum("failed") / F.sum("documents")).first()[0] or 0.0
    spread, chance = hosts.agg(F.avg((share - mean) ** 2), F.avg(F.lit(mean * (1 - mean)) / F.col("documents"))).first()
    beyond = max((spread or 0.0) - (chance or 0.0), 1e-6)
    weight = min(max(mean * (1 - mean) / beyond - 1, 2.0), 10_000.0)
    return hosts.select("host", ((F.col("failed") + mean * weight) / (F.col("documents") + weight)).alias("rate"))


def judged(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Counts and verdict for every row: ``base_failed`` and ``kept``.

    Texts of fewer than 50 words, and those with more than half of their words in repeated
    runs of three, fail whatever their host.  A null text has no words.  Rows
    without a host count as one host.  Repeated rows count each; other columns
    are not read.
    """
    work = Workspace(docs.sparkSession, "host-rules")
    counts = text_counts(docs, key, text, host)
    base = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    failed = sum((F.expr(rule).cast("int") for rule in RULES.values()), F.lit(0))
    counts = work.save(counts.withColumns({"base_failed": base, "rules_failed": failed}))
    hosts = counts.groupBy("host").agg(F.count("*").alias("documents"), F.sum((F.col("base_failed") | (F.col("rules_failed") > 0)).cast("long")).alias("failed"))
    rates = shrunk_rates(work.save(hosts))
    allowed = F.when(F.col("rate") > BAD_HOST, -1).when(F.col("rate") < GOOD_HOST, 1).otherwise(0)
    out = counts.alias("c").join(rates.alias("r"), F.col("c.host").eqNullSafe(F.col("r.host")))
    kept = ~F.col("base_failed") & (F.col("rules_failed") <= allowed)
    return out.select(F.col("key").alias(key), *_COUNTS, "rules_failed", "rate", "base_failed", kept.alias("kept"))
