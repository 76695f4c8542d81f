"""Words of UTF-8 texts as numpy arrays of 64-bit hashes.

A word is a longest run of bytes outside space and ``\\t\\n\\v\\f\\r``.  All of
these are single bytes in UTF-8, so texts are cut without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time: many short texts together, or a part of a long one.
PIECE = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# One odd factor for each position in a word; longer words reuse them.
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the input reaches every bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string or binary column and the bounds of its texts; null: empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def groups(bounds: np.ndarray, size: int = PIECE) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together, each at least one text."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last
        first = last


def _cuts(text: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """A long text in parts of about ``size`` bytes, cut at white space only."""
    at = 0
    while len(text) - at > size:
        end = at + size
        while end < len(text):
            gap = np.flatnonzero(_SPACE[text[end : end + size]])
            if len(gap):
                end += int(gap[0])
                break
            end += size
        yield text[at : min(end, len(text))]
        at = min(end, len(text))
    yield text[at:]


def _hashes(data: np.ndarray, bounds: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    inside = ~_SPACE[data]
    left, right = inside.copy(), inside.copy()
    left[1:] &= ~inside[:-1]
    right[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    left[edges] = inside[edges]
    right[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(left)
    lengths = np.flatnonzero(right) + 1 - starts
    ends = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), ends
    letters = data[inside]
    if lower:
        letters = _LOWER[letters]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters), dtype=np.int32) - np.repeat(first.astype(np.int32), lengths)
    values = _FACTORS[place & (len(_FACTORS) - 1)] * (letters + np.uint64(1))
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64)), ends


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of some texts, and where each text's words begin.

    ``lower`` ignores the case of A-Z.  Call it with the texts of one of ``groups``;
    a long text is hashed in parts, so that memory holds little more than the text.
    """
    if len(bounds) == 2 and len(data) > 2 * PIECE:
        parts = [_hashes(x, np.array([0, len(x)]), lower)[0] for x in _cuts(data, PIECE)]
        out = np.concatenate(parts)
        return out, np.array([0, len(out)])
    return _hashes(data, bounds, lower)


def words_by_text(column: pa.Array, lower: bool = False) -> Iterator[np.ndarray]:
    """The word hashes of every text of an Arrow string column, in order."""
    data, bounds = text_bytes(column)
    for a, b in groups(bounds):
        part = bounds[a : b + 1]
        words, ends = word_hashes(data[part[0] : part[-1]], part - part[0], lower)
        for i in range(b - a):
            yield words[ends[i] : ends[i + 1]]


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; with fewer words, of the whole run."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = (total ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total
