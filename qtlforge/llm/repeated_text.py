"""Removing passages that repeat earlier text, byte by byte, over a whole corpus.

A byte goes if a string of ``length`` bytes that covers it also starts earlier.  This
asks which strings of that length are equal, as a suffix array would tell.  Strings
are put into buckets that are refined step by step (bucket-pointer refinement):

* Every string belongs to the bucket of one of its q-grams, the one with the smallest hash.
  Neighbouring strings mostly share it, so they travel as one row, a stretch.
* Buckets with one stretch are done.  Equal stretches need no look at their text: all but
  the first are repeats.  Only buckets that hold different stretches go on.
* There, all places get a bucket number by their next 4 bytes.  Sorting by the pairs of
  numbers at a place and 4 bytes later gives numbers for 8 bytes, which are used again in
  the same way for 16, 32 and so on, until numbers stand for whole strings.
* A bucket with very many different stretches, such as one around a common line, is dealt out
  string by string.  Equal strings still meet, while those from different texts around the line
  spread over tasks.  What a task reads of one string again and again is settled there.

Repeats within one text are found where the text is read, so that texts which repeat
themselves over and over make few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtlforge.llm.storage import Workspace
from qtlforge.llm.words import mix, text_bytes

GRAM = 32
BLOCK_ROWS = 1 << 20  # Stretches in a block of buckets on average,
MIXED_ROWS = 1 << 13  # and in a block whose text is looked at.  Larger buckets are dealt out by string,
STRINGS = 1 << 17  # so many of them in a block on average.

_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(1 << 16, np.uint64(0x9E3779B97F4A7C15 | 1))], dtype=np.uint64)
_UNPOWERS = np.cumprod(np.r_[np.uint64(1), np.full(1 << 16, np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64)))], dtype=np.uint64)
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def string_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from every place on."""
    out = []
    step = 1 << 15
    for a in range(0, max(len(text) - length + 1, 0), step):
        part = text[a : a + step + length - 1]
        sums = np.r_[np.uint64(0), np.cumsum(_CODES[part] * _POWERS[: len(part)], dtype=np.uint64)]
        n = len(part) - length + 1
        out.append(mix((sums[length:] - sums[:n]) * _UNPOWERS[:n]))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _smallest_grams(text: np.ndarray, length: int) -> np.ndarray:
    """For every string, the hash of its smallest q-gram (upper half) and its place."""
    grams = string_hashes(text, GRAM)
    low = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[: len(low) - (width - span)], low[width - span :])


def _seen_before(hashes: np.ndarray) -> np.ndarray:
    """Whether an equal hash stands earlier."""
    values = np.sort(hashes)  # much faster than their order, which few texts need
    if not (values[1:] == values[:-1]).any():
        return np.zeros(len(hashes), bool)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = True
    return out


def _stretches(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(gram, stretch, start, strings) of each run of strings with the same smallest q-gram."""
    strings = string_hashes(text, length)
    low = _smallest_grams(text, length)
    cuts = np.flatnonzero(np.r_[True, low[1:] != low[:-1], True])
    starts, ends = cuts[:-1], cuts[1:]
    new = np.add.reduceat(~_seen_before(strings), starts) > 0
    starts, ends = starts[new], ends[new]
    # Its first and last string cover a stretch.
    whole = mix(strings[starts] * np.uint64(3) + strings[ends - 1] + (ends - starts).astype(np.uint64))
    return low[starts] >> np.uint64(32), whole, starts, ends - starts


def _place(key: str, text: str) -> F.Column:
    """A number for each text that orders them by key; texts without a key come last."""
    return F.coalesce(F.col(key).cast("long"), F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text), 2))


_STRETCH = np.dtype([("gram", np.uint32), ("count", np.uint16), ("whole", np.uint64), ("doc", np.int64), ("start", np.uint32)])


def _cut_to_blocks(docs: DataFrame, length: int, blocks: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            rows = np.concatenate(held)
            block = rows["gram"] % np.uint32(blocks)
            order = np.argsort(block, kind="stable")
            rows, block = rows[order], block[order]
            cuts = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True])
            data = [rows[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            return pa.record_batch({"block": block[cuts[:-1]].astype(np.int64), "rows": pa.array(data, pa.binary())})

        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            for i, doc in enumerate(batch.column(0).to_pylist()):
                text = data[bounds[i] : bounds[i + 1]]
                if len(text) < length:
                    continue
                gram, whole, start, count = _stretches(text, length)
                rows = np.empty(len(gram), _STRETCH)
                rows["gram"], rows["whole"], rows["start"], rows["count"], rows["doc"] = gram, whole, start, count, doc
                held.append(rows)
                size += len(rows)
                if size >= BLOCK_ROWS:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return docs.mapInArrow(cut, "block long, rows binary")


def _first_look(most: int):
    def look(table: pa.Table) -> pa.Table:
        """Stretches of a block that repeat an earlier one, and first ones in mixed buckets.

        Buckets with more than ``most`` different stretches are ``large``.
        """
        rows = np.frombuffer(b"".join(table["rows"].to_pylist()), _STRETCH)
        rows = rows[np.lexsort((rows["start"], rows["doc"], rows["whole"], rows["gram"]))]
        bucket = np.r_[True, rows["gram"][1:] != rows["gram"][:-1]]
        new = bucket | np.r_[True, rows["whole"][1:] != rows["whole"][:-1]]
        number = np.cumsum(bucket) - 1
        different = np.bincount(number, new)[number]
        mixed = different > 1
        # Rows that repeat a text whole, key included, are no earlier than each other.
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        again = (rows["doc"] != rows["doc"][first]) | (rows["start"] != rows["start"][first])
        keep = again | mixed & new
        out = rows[keep]
        columns = {"doc": out["doc"], "gram": out["gram"].astype(np.int64), "start": out["start"].astype(np.int32), "count": out["count"].astype(np.int32)}
        return pa.table(columns | {"again": again[keep], "large": different[keep] > most})

    return look


def _refined(texts: np.ndarray, length: int) -> np.ndarray:
    """A bucket number for the ``length`` bytes from every place of some joined texts on.

    Places whose bytes come only once have -1.  They are done as soon as they are alone in a
    bucket, and so is every place that needs them.  Those too near their text's end get numbers
    without meaning.
    """
    padded = np.r_[texts, np.zeros(length, np.uint8)].astype(np.uint32)
    n, span = len(texts), 4
    number = padded[:-3] | padded[1:-2] << np.uint32(8) | padded[2:-1] << np.uint32(16) | padded[3:] << np.uint32(24)
    number = number.astype(np.int64)
    while span < length:
        step = min(span, length - span)
        left, right = number[:-step], number[step:]
        going = np.flatnonzero((left >= 0) & (right >= 0))
        pairs = left[going].view(np.uint64) << np.uint64(32) | right[going].view(np.uint64)
        order = np.argsort(pairs)
        pairs = pairs[order]
        new = np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)]
        alone = new & np.r_[new[1:], True][: len(pairs)]
        number = np.full(len(left), -1)
        number[going[order]] = np.where(alone, -1, np.cumsum(new) - 1)
        span += step
    return number[:n]


def _numbered(strings: np.ndarray) -> np.ndarray:
    """A number for each row of bytes, equal for equal rows."""
    order = np.argsort(np.ascontiguousarray(strings).view(f"V{strings.shape[1]}").ravel(), kind="stable")
    number = np.zeros(len(strings), np.int64)
    number[order[1:]] = np.cumsum((strings[order[1:]] != strings[order[:-1]]).any(1))
    return number


def _not_first(number: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a string with the same number starts earlier."""
    order = np.lexsort((at, doc, number))
    new = np.r_[True, number[order[1:]] != number[order[:-1]]][: len(order)]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    again = np.zeros(len(number), bool)
    again[order] = (doc[order] != doc[first]) | (at[order] != at[first])
    return again


def _runs(again: np.ndarray, row: np.ndarray, doc: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """The marked strings as runs, which end with their stretch."""
    inside = again & np.r_[False, again[:-1] & (row[1:] == row[:-1])]
    edge = np.flatnonzero(again & ~inside)
    last = np.flatnonzero(again & ~np.r_[inside[1:], False])
    return {"doc": doc[edge], "start": at[edge].astype(np.int32), "count": (last - edge + 1).astype(np.int32)}


def _mixed_buckets(length: int):
    def refine(table: pa.Table) -> pa.Table:
        """Runs of strings that equal an earlier one of their bucket."""
        if table["text"].null_count:  # a block of runs that are settled
            return table.select(["doc", "start", "count"])
        data, bounds = text_bytes(table["text"])
        sizes = np.diff(bounds)
        doc, start = table["doc"].to_numpy(), table["start"].to_numpy().astype(np.int64)
        strings = sizes - length + 1
        row = np.repeat(np.arange(len(sizes)), strings)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        if len(row) == len(sizes):
            number = _numbered(data.reshape(-1, length))
        else:
            number = _refined(data, length)[np.repeat(np.cumsum(sizes) - sizes, strings) + inner]
        at, again, several = start[row] + inner, np.zeros(len(row), bool), np.flatnonzero(number >= 0)
        again[several] = _not_first(number[several], doc[row[several]], at[several])
        return pa.table(_runs(again, row, doc[row], at))

    return refine


def _dealt_by_string(parts: list[tuple[int, int, np.ndarray]], length: int, before: int, blocks: int) -> pa.RecordBatch:
    """The different strings of some stretches (doc, start, text), each in the block of its hash.

    Those that equal an earlier one here are settled: they come as runs without text, in blocks
    of their own.  So a string that very many texts have makes few rows.
    """
    counts = np.array([len(text) - length + 1 for *_, text in parts])
    row = np.repeat(np.arange(len(parts)), counts)
    doc = np.array([d for d, *_ in parts], np.int64)[row]
    at = np.concatenate([np.arange(s, s + n) for (_, s, _), n in zip(parts, counts)])
    strings = np.concatenate([np.lib.stride_tricks.sliding_window_view(text, length) for *_, text in parts])
    block = np.concatenate([string_hashes(text, length) for *_, text in parts]) % np.uint64(blocks)
    again = _not_first(_numbered(strings), doc, at)
    runs, new = _runs(again, row, doc, at), ~again
    n, settled = int(new.sum()), len(runs["doc"])
    bounds = np.arange(n + settled + 1, dtype=np.int32).clip(max=n) * np.int32(length)
    has_text = np.packbits(np.arange(n + settled) < n, bitorder="little")
    return pa.record_batch(
        {
            "block": np.r_[before + block[new].astype(np.int64), before + blocks + runs["start"].astype(np.int64) % blocks],
            "doc": np.r_[doc[new], runs["doc"]],
            "start": np.r_[at[new].astype(np.int32), runs["start"]],
            "count": np.r_[np.ones(n, np.int32), runs["count"]],
            "text": pa.Array.from_buffers(pa.binary(), n + settled, [pa.py_buffer(x) for x in (has_text, bounds, strings[new])]),
        }
    )


def removed_runs(text: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Which bytes of a text go: those in its own repeats and in the given runs of strings."""
    steps = np.zeros(len(text) + 1, np.int64)
    if len(text) >= length:
        own = np.flatnonzero(_seen_before(string_hashes(text, length)))
        np.add.at(steps, own, 1)
        np.add.at(steps, own + length, -1)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + counts + length - 1, -1)
    return np.cumsum(steps[:-1]) > 0


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100, with_text: bool = False) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts earlier.

    Earlier means in a text with a smaller key, or further ahead in the same text;
    strings lie within one text and are judged on the texts as given.  Returns the key,
    ``n_bytes``, ``n_removed``, ``n_spans`` (longest runs cut) and ``kept_sha256`` of
    the bytes left, and these as binary ``kept`` if ``with_text``.  A null text is an empty
    one.  Texts without a key come after all others.  Rows that repeat a key must
    repeat the text; they count as one text.  Other columns are not read.
    """
    if not GRAM <= length < 1 << 16:
        raise ValueError(f"strings must have {GRAM} to 65535 bytes")
    work = Workspace(docs.sparkSession, "repeats")
    texts = docs.select(_place(key, text).alias("doc"), F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(64, total // 40 // BLOCK_ROWS)
    found = _cut_to_blocks(texts.select("doc", "text"), length, blocks).groupBy("block")
    found = work.save(found.applyInArrow(_first_look(MIXED_ROWS), "doc long, gram long, start int, count int, again boolean, large boolean"))
    stretches, strings = found.where("not again").agg(F.count_if(~F.col("large")), F.sum(F.when(F.col("large"), F.col("count")))).first()
    mixed_blocks, string_blocks = max(64, stretches // MIXED_ROWS), max(64, (strings or 0) // STRINGS)

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, held = [], 0
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            out = []
            for i, (doc, parts) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                own = data[bounds[i] : bounds[i + 1]]
                for p in parts:
                    part = own[p["start"] : p["start"] + p["count"] + length - 1]
                    if not p["large"]:
                        out.append((p["gram"] % mixed_blocks, doc, p["start"], p["count"], part.tobytes()))
                        continue
                    single.append((doc, p["start"], part.copy()))
                    held += p["count"]
                    if held >= STRINGS:
                        yield _dealt_by_string(single, length, mixed_blocks, string_blocks)
                        single, held = [], 0
            columns = zip(*out) if out else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "doc", "start", "count", "text"])
        if single:
            yield _dealt_by_string(single, length, mixed_blocks, string_blocks)

    mixed = found.where("not again").groupBy("doc").agg(F.collect_list(F.struct("gram", "start", "count", "large")).alias("parts"))
    once = texts.select("doc", "text").join(mixed, "doc")
    parts = once.select("doc", "text", "parts").mapInArrow(texts_of, "block long, doc long, start int, count int, text binary")
    more = work.save(parts.groupBy("block").applyInArrow(_mixed_buckets(length), "doc long, start int, count int"))

    runs = found.where("again").select("doc", "start", "count").unionByName(more)
    runs = runs.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            starts, counts = batch.column(2), batch.column(3)
            out = []
            for i in range(len(batch)):
                own = data[bounds[i] : bounds[i + 1]]
                s, c = (np.array(x[i].as_py() or [], np.int64) for x in (starts, counts))
                gone = removed_runs(own, s, c, length)
                kept = own[~gone].tobytes()
                spans = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0
                out.append((len(own), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
            names = ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns][: 5 + with_text], names[: 5 + with_text])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    joined = texts.join(runs, "doc", "left").select("key", "text", "starts", "counts")
    return joined.mapInArrow(cut, schema).withColumnRenamed("key", key)
