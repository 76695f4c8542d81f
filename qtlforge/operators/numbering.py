"""Distributed row numbering.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single task.  ``number_rows`` gives the same numbers while the data stays
spread out: rows are range-partitioned and sorted on the numbering key, each
partition counts its rows per group, a running sum over those (small) counts
gives every block its offset, and each row adds its position inside its block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qtlforge.session import shared_dir

_ID, _PART, _FIRST, _ROWS, _BEFORE = "_nr_id", "_nr_part", "_nr_first", "_nr_rows", "_nr_before"
# monotonically_increasing_id() keeps the partition id in the upper 31 bits.
_PARTITION_SHIFT = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "row_no",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``partition_by`` group in ``order_by`` order.

    Equivalent to ``row_number().over(Window.partitionBy(*partition_by)
    .orderBy(*order_by))`` (exact ties are numbered in any order), but neither
    a global order nor a large group is funnelled through one task.
    """
    spark = df.sparkSession
    shared_dir(spark)  # makes sure a checkpoint folder is known
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in partition_by] + [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_ID, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_ID), _PARTITION_SHIFT))
    )
    # Both uses below must see the same partitioning and ids: cut the lineage
    # with a reliable checkpoint in the shared folder.
    tagged = tagged.checkpoint(eager=True)
    blocks = tagged.groupBy(_PART, *partition_by).agg(
        F.min(_ID).alias(_FIRST), F.count(F.lit(1)).alias(_ROWS)
    )
    running = Window.partitionBy(*partition_by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(_BEFORE, F.coalesce(F.sum(_ROWS).over(running), F.lit(0)))
    b = blocks.alias("_nr_b")
    t = tagged.alias("_nr_t")
    cond = [F.col(f"_nr_t.{_PART}") == F.col(f"_nr_b.{_PART}")]
    cond += [F.col(f"_nr_t.{c}").eqNullSafe(F.col(f"_nr_b.{c}")) for c in partition_by]
    joined = t.join(b, cond, "inner")
    number = F.col(f"_nr_b.{_BEFORE}") + (F.col(f"_nr_t.{_ID}") - F.col(f"_nr_b.{_FIRST}")) + F.lit(start)
    return joined.select(*[F.col(f"_nr_t.{c}") for c in df.columns], number.alias(name))


def dense_numbers(
    df: DataFrame, key: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Dense rank of ``key`` in ascending order, added to every row of ``df``."""
    keys = df.select(*[F.col(c).alias(f"_dk_{c}") for c in key]).distinct()
    numbered = number_rows(keys, order_by=[f"_dk_{c}" for c in key], name=name, start=start)
    cond = [df[c].eqNullSafe(numbered[f"_dk_{c}"]) for c in key]
    return df.join(numbered, cond, "inner").select(*[df[c] for c in df.columns], numbered[name])


def running_totals(
    df: DataFrame,
    weight: str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = the sum of ``weight`` over the rows of the same
    ``partition_by`` group that come before the row in ``order_by`` order.

    The distributed form of a running sum over a window: like
    :func:`number_rows`, rows are range-partitioned on the keys, each
    partition sums its block of every group, block offsets come from the
    (small) table of block sums, and each row adds the running sum inside its
    block.  A group larger than one task is spread over many partitions.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in partition_by] + [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_ID, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_ID), _PARTITION_SHIFT))
    ).checkpoint(eager=True)
    inside = Window.partitionBy(_PART, *partition_by).orderBy(_ID).rowsBetween(Window.unboundedPreceding, -1)
    rows = tagged.withColumn("_rt_in", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    blocks = tagged.groupBy(_PART, *partition_by).agg(F.sum(weight).alias(_ROWS))
    earlier = Window.partitionBy(*partition_by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(_BEFORE, F.coalesce(F.sum(_ROWS).over(earlier), F.lit(0)))
    r = rows.alias("_rt_r")
    b = blocks.alias("_rt_b")
    cond = [F.col(f"_rt_r.{_PART}") == F.col(f"_rt_b.{_PART}")]
    cond += [F.col(f"_rt_r.{c}").eqNullSafe(F.col(f"_rt_b.{c}")) for c in partition_by]
    total = F.col(f"_rt_b.{_BEFORE}") + F.col("_rt_r._rt_in")
    return r.join(b, cond, "inner").select(*[F.col(f"_rt_r.{c}") for c in df.columns], total.alias(name))


def extend_ids(
    existing: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    id_col: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """A dimension grown by the ``candidates`` rows whose ``key`` it lacks (nulls equal each other).

    Existing rows keep their ids; new rows are numbered after the existing
    maximum in ``order_by`` order, so ids never change once given.  The
    maximum is one scalar read from the dimension."""
    held = existing.select(*[F.col(c).alias(f"_ei_{c}") for c in key])
    fresh = candidates.join(held, [F.col(c).eqNullSafe(F.col(f"_ei_{c}")) for c in key], "left_anti")
    top = existing.agg(F.max(id_col)).collect()[0][0] or 0
    id_type = existing.schema[id_col].dataType
    numbered = number_rows(fresh, order_by, name=id_col, start=int(top) + 1)
    return existing.unionByName(numbered.withColumn(id_col, F.col(id_col).cast(id_type)).select(*existing.columns))
