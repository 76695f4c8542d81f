"""Exact, linearly interpolated quantiles that stay distributed for huge groups.

``percentile`` merges every distinct value of a group in one task, which a
group holding a large share of the rows cannot afford.  Here each group's
values are counted, a distributed running sum (``running_totals``) gives
every distinct value its rank range, and only the (at most two per
probability) values at the wanted ranks are gathered per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtlforge.operators.numbering import running_totals


def exact_quantiles(
    df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group: ``n`` (non-null values) and, for every probability ``p``,
    the value at 0-based position ``(n - 1) * p`` of the sorted values,
    interpolated linearly between its neighbours (the ``percentile`` and R
    type-7 definition)."""
    group = list(group)
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_q_c"))
    return counted_quantiles(counts, group, value, "_q_c", probs, names)


def counted_quantiles(
    counts: DataFrame, group: Sequence[str], value: str, count: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """:func:`exact_quantiles` of values given as (group, value, count) rows,
    one row per distinct non-null value of a group."""
    group = list(group)
    if count != "_q_c":
        counts = counts.select(*group, value, F.col(count).alias("_q_c"))
    ranked = running_totals(counts, "_q_c", [value], group, name="_q_below")
    sizes = counts.groupBy(*group).agg(F.sum("_q_c").alias("n"))
    wanted = F.array(
        *[
            F.struct(F.lit(i).alias("_q_i"), F.lit(side).alias("_q_side"), rank.alias("_q_rank"))
            for i, p in enumerate(probs)
            for side, rank in (
                ("lo", F.floor((F.col("n") - 1) * F.lit(p))),
                ("hi", F.ceil((F.col("n") - 1) * F.lit(p))),
            )
        ]
    )
    targets = sizes.select(*group, "n", F.inline(wanted))
    t = targets.alias("_q_t")
    r = ranked.alias("_q_r")
    cond = [F.col(f"_q_t.{c}").eqNullSafe(F.col(f"_q_r.{c}")) for c in group]
    cond += [
        F.col("_q_r._q_below") <= F.col("_q_t._q_rank"),
        F.col("_q_t._q_rank") < F.col("_q_r._q_below") + F.col("_q_r._q_c"),
    ]
    picked = t.join(r, cond, "inner").select(
        *[F.col(f"_q_t.{c}").alias(c) for c in group], "_q_t.n", "_q_t._q_i", "_q_t._q_side",
        F.col(f"_q_r.{value}").cast("double").alias("_q_v"),
    )
    aggs = []
    for i, (p, name) in enumerate(zip(probs, names)):
        lo = F.max(F.when((F.col("_q_i") == i) & (F.col("_q_side") == "lo"), F.col("_q_v")))
        hi = F.max(F.when((F.col("_q_i") == i) & (F.col("_q_side") == "hi"), F.col("_q_v")))
        frac = (F.col("n") - 1) * F.lit(p) - F.floor((F.col("n") - 1) * F.lit(p))
        aggs.append((lo, hi, frac, name))
    out = picked.groupBy(*group, "n").agg(
        *[lo.alias(f"_lo_{name}") for lo, _, _, name in aggs], *[hi.alias(f"_hi_{name}") for _, hi, _, name in aggs]
    )
    return out.select(
        *group, "n",
        *[
            (F.col(f"_lo_{name}") + frac * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))).alias(name)
            for _, _, frac, name in aggs
        ],
    )
