"""Genomic range joins planned as equi-joins on (chromosome, bin).

A condition such as ``a.pos BETWEEN b.start AND b.end`` alone plans as a
nested loop, and chromosome equality alone is a hash join with huge keys.  Each
side is given the fixed-width bins it touches (intervals are exploded over
their bins, points take one bin), the sides are joined on chromosome and bin,
and the exact condition is kept as a residual filter.  Every matching pair is
produced exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BIN = "_rj_bin"

# Bin widths: intervals of regions and genes span 1-2 Mb, band joins are a
# few hundred bases wide.
INTERVAL_BIN = 1_000_000
BAND_BIN = 10_000


def _bin_of(pos: Column, width: int) -> Column:
    return F.floor(pos.cast("bigint") / F.lit(width)).cast("bigint")


def _bins_over(start: Column, end: Column, width: int) -> Column:
    lo = _bin_of(start, width)
    hi = _bin_of(end, width)
    return F.explode(F.sequence(lo, F.greatest(lo, hi)))


def point_in_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    point_chrom: str,
    point_pos: str,
    iv_chrom: str,
    iv_start: str,
    iv_end: str,
    width: int = INTERVAL_BIN,
    strict: bool = False,
) -> DataFrame:
    """Pairs with equal chromosome and ``iv_start <= pos <= iv_end``
    (``<`` on both ends when ``strict``).  Column names must not clash."""
    p = points.withColumn(_BIN, _bin_of(F.col(point_pos), width))
    iv = intervals.where(F.col(iv_start).isNotNull() & F.col(iv_end).isNotNull()).withColumn(
        _BIN, _bins_over(F.col(iv_start), F.col(iv_end), width)
    )
    pos = p[point_pos]
    inside = (pos > iv[iv_start]) & (pos < iv[iv_end]) if strict else pos.between(iv[iv_start], iv[iv_end])
    cond = (p[point_chrom] == iv[iv_chrom]) & (p[_BIN] == iv[_BIN]) & inside
    return p.join(iv, cond, "inner").drop(p[_BIN]).drop(iv[_BIN])


def band_join(
    left: DataFrame,
    right: DataFrame,
    left_chrom: str,
    left_pos: str,
    right_chrom: str,
    right_pos: str,
    radius: int,
    width: int = BAND_BIN,
) -> DataFrame:
    """Pairs with equal chromosome and ``abs(left_pos - right_pos) <= radius``."""
    lp = F.col(left_pos).cast("bigint")
    l_side = left.where(F.col(left_pos).isNotNull()).withColumn(
        _BIN, _bins_over(lp - F.lit(radius), lp + F.lit(radius), width)
    )
    r_side = right.withColumn(_BIN, _bin_of(F.col(right_pos), width))
    diff = F.abs(l_side[left_pos].cast("bigint") - r_side[right_pos].cast("bigint"))
    cond = (l_side[left_chrom] == r_side[right_chrom]) & (l_side[_BIN] == r_side[_BIN]) & (diff <= F.lit(radius))
    return l_side.join(r_side, cond, "inner").drop(l_side[_BIN]).drop(r_side[_BIN])


# Bins that a chromosome has for ``in_reach``; positions beyond them share the last one.
LAST_BIN = 25_000


def in_reach(
    rows: DataFrame, points: DataFrame, row_chrom: str, row_pos: str, point_chrom: str, point_pos: str, radius: int
) -> DataFrame:
    """The rows that may lie within ``radius`` bases of a point, by bins of 10,000 bases.

    Drops most rows before they are aggregated or shuffled for a band join.  A
    chromosome has at most ``LAST_BIN`` bins, however many points there are, so the
    distinct bins always fit a broadcast."""
    at = F.col(point_pos).cast("bigint")
    bins = _bins_over(F.least(at, F.lit(LAST_BIN * BAND_BIN)) - F.lit(radius), F.least(at + F.lit(radius), F.lit(LAST_BIN * BAND_BIN)), BAND_BIN)
    near = points.where(at.isNotNull()).select(F.col(point_chrom).alias("_near_chrom"), bins.alias("_near_bin")).distinct()
    own = F.least(_bin_of(F.col(row_pos), BAND_BIN), F.lit(LAST_BIN))
    return rows.join(F.broadcast(near), (F.col(row_chrom) == F.col("_near_chrom")) & (own == F.col("_near_bin")), "left_semi")


def interval_overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_chrom: str,
    left_start: str,
    left_end: str,
    right_chrom: str,
    right_start: str,
    right_end: str,
    width: int = INTERVAL_BIN,
) -> DataFrame:
    """Pairs on the same chromosome whose closed intervals overlap.

    Both sides are exploded over their bins; a pair is kept only in the bin of
    the larger start, which both intervals contain, so it appears once.
    """
    l_side = left.where(F.col(left_start).isNotNull() & F.col(left_end).isNotNull()).withColumn(
        _BIN, _bins_over(F.col(left_start), F.col(left_end), width)
    )
    r_side = right.where(F.col(right_start).isNotNull() & F.col(right_end).isNotNull()).withColumn(
        _BIN, _bins_over(F.col(right_start), F.col(right_end), width)
    )
    overlap = (l_side[left_start] <= r_side[right_end]) & (l_side[left_end] >= r_side[right_start])
    home = _bin_of(F.greatest(l_side[left_start], r_side[right_start]), width) == l_side[_BIN]
    cond = (l_side[left_chrom] == r_side[right_chrom]) & (l_side[_BIN] == r_side[_BIN]) & overlap & home
    return l_side.join(r_side, cond, "inner").drop(l_side[_BIN]).drop(r_side[_BIN])
