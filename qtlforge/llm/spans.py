"""Spans found in texts: their form as a column, and summaries of them.

A span is a kind, a start and an end (exclusive) in code points, and whether a fixed
pattern found it (``base``) or a model did.  A text's spans are in order of start,
then kind.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


def written(spans: str | Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def base_only(spans: str) -> Column:
    return F.filter(spans, lambda s: s.base)


def number_of(spans: str, kind: str) -> Column:
    """How many spans of one kind the fixed patterns found."""
    return F.size(F.filter(spans, lambda s: s.base & (s.kind == kind))).cast("long")


class Taken:
    """Spans in order of start, which tell quickly what lies where."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self.spans = sorted(spans)
        self.starts = [a for a, _ in self.spans]
        self.ends = list(accumulate((b for _, b in self.spans), max))  # the furthest so far

    def overlapping(self, start: int, end: int) -> list[tuple[int, int]]:
        """The spans that share a place with this one."""
        near = self.spans[bisect_right(self.ends, start) : bisect_left(self.starts, end)]
        return [(a, b) for a, b in near if b > start]

    def free(self, start: int, end: int) -> bool:
        """Whether a span overlaps none of them."""
        before = bisect_left(self.starts, end)
        return not before or self.ends[before - 1] <= start
