"""Distribution summaries: exact box plots, approximate quartiles and
Gaussian kernel densities, all as grouped aggregations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from qtlforge.operators.quantiles import counted_quantiles
from qtlforge.session import shared_dir

QUARTILES = [0.25, 0.5, 0.75]
WHISKER_IQR = 1.5
DENSITY_POINTS = 512
# Rank accuracy of the approximate quartiles: relative rank error 1 / accuracy.
APPROX_ACCURACY = 10_000


def exact_quartiles(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """n and linearly interpolated quartiles (positions 1 + (n - 1) p)."""
    return (
        df.groupBy(*group)
        .agg(F.count(value).alias("n"), F.percentile(F.col(value), QUARTILES).alias("_q"))
        .select(*group, "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["q1", "median", "q3"])])
    )


def box_plot(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Box-plot numbers per group: quartiles, whiskers at the furthest values
    within 1.5 IQR of the box, and the number of values beyond them."""
    q = exact_quartiles(df, group, value)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        *group,
        "n", "q1", "median", "q3",
        (F.col("q1") - F.lit(WHISKER_IQR) * iqr).alias("_lo"),
        (F.col("q3") + F.lit(WHISKER_IQR) * iqr).alias("_hi"),
    )
    v = F.col(value)
    return (
        df.select(*group, value)
        .join(fences, list(group), "inner")
        .groupBy(*group, "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
            F.count(F.when((v < F.col("_lo")) | (v > F.col("_hi")), v)).alias("n_outliers"),
        )
    )


def approx_quartiles(df: DataFrame, group: Sequence[str], value: str, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Exact n and quartiles from a mergeable sketch; every returned value is a
    value of the group, with rank error at most n / accuracy."""
    return (
        df.groupBy(*group)
        .agg(
            F.count(value).alias("n"),
            F.percentile_approx(F.col(value), QUARTILES, accuracy).alias("_q"),
        )
        .select(*group, "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["q1", "median", "q3"])])
    )


def bandwidth(n: Column, sd: Column, iqr: Column, any_x: Column) -> Column:
    """Rule-of-thumb bandwidth 0.9 * min(sd, IQR / 1.34) * n^-0.2.

    A zero bandwidth falls back to sd, then to |x| (all values are equal
    then), then to 1.
    """
    h = F.lit(0.9) * F.least(sd, iqr / F.lit(1.34)) * F.pow(n.cast("double"), F.lit(-0.2))
    return (
        F.when(h > 0, h)
        .when(sd > 0, sd)
        .when(F.abs(any_x) > 0, F.abs(any_x))
        .otherwise(F.lit(1.0))
    )


def kernel_density(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    grid_group: Sequence[str] | None = None,
    points: int = DENSITY_POINTS,
    min_rows: int = 2,
) -> DataFrame:
    """Gaussian kernel density of ``value`` per ``group`` on an equally spaced grid.

    The grid runs from the smallest to the largest value of each
    ``grid_group`` (a coarser grouping, by default the group itself), with
    ``points`` points numbered from 1.  Groups with fewer than ``min_rows``
    rows are left out.  Equal values are counted first, so the kernel is
    evaluated once per distinct value and grid point.  Each partition sums
    the kernels of the values it holds (vectorised, in bounded blocks) and
    Spark adds the partial sums per (group, grid point), so even a group with
    a large share of all rows is spread over many tasks.

    Returns ``group``, ``grid_index``, ``x`` and ``density``.
    """
    group = list(group)
    grid_group = list(grid_group) if grid_group is not None else group
    x = F.col(value)
    rows = df.where(x.isNotNull())
    # Quartiles and kernels both read the counts of equal values: written once.
    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is known
    counts = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    quartiles = counted_quantiles(counts, group, value, "_c", [0.25, 0.75], ["_q1", "_q3"]).withColumnRenamed("n", "_n")
    moments = rows.groupBy(*group).agg(
        F.stddev_samp(x).alias("_sd"), F.min(x).alias("_min"), F.max(x).alias("_max"),
        F.approx_count_distinct(x).alias("_d"),  # only sets how the work is split
    )
    stats = (
        quartiles.where(F.col("_n") >= min_rows)
        .join(moments, group, "inner")
        .select(
            *group, "_n", "_min", "_max", "_d",
            bandwidth(F.col("_n"), F.col("_sd"), F.col("_q3") - F.col("_q1"), F.col("_min")).alias("_h"),
        )
    )
    ranges = stats.groupBy(*grid_group).agg(F.min("_min").alias("_lo"), F.max("_max").alias("_hi"))
    # Each group goes to one partition, or, when it has many distinct values,
    # to several (a salt of the value), so partial sums come back as about one
    # grid per group while a very large group is still split over tasks.
    pieces = F.greatest(F.lit(1), F.ceil(F.col("_d") / F.lit(KERNEL_PIECE)))
    inputs = (
        counts.join(stats.select(*group, "_n", "_h", "_d"), group, "inner")
        .join(ranges, grid_group, "inner")
        .withColumn("_salt", F.pmod(F.xxhash64(x), pieces))
        # An explicit count: adaptive execution must not fold this work into one task.
        .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *group, "_salt")
        # In order of group, a batch holds few groups and gives few partial grids.
        .sortWithinPartitions(*group)
        .select(*group, F.col(value).cast("double").alias("_x"), "_c", "_lo", "_hi", "_h")
    )
    schema = StructType(
        [f for f in df.schema.fields if f.name in group]
        + [StructField("grid_index", IntegerType(), False), StructField("_k", DoubleType(), False)]
    )
    partials = inputs.mapInPandas(_kernel_partials(group, points), schema)
    sums = partials.groupBy(*group, "grid_index").agg(F.sum("_k").alias("_k"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    return (
        sums.join(stats.select(*group, "_n", "_h"), group, "inner")
        .join(ranges, grid_group, "inner")
        .select(
            *group,
            "grid_index",
            (F.col("_lo") + (F.col("grid_index") - F.lit(1)).cast("double") * step).alias("x"),
            (F.col("_k") / (F.col("_n") * F.col("_h"))).alias("density"),
        )
    )


# Distinct values of one group handled by one task when summing kernels.
KERNEL_PIECE = 50_000
# Values per numpy block when summing kernels: a block is at most
# KERNEL_BLOCK x points doubles (8 MB at 2,000 x 512).
KERNEL_BLOCK = 2_000


def _kernel_partials(group: Sequence[str], points: int):
    """Partition-local kernel sums: for every group present in a batch, the
    sum over its values of count * exp(-z^2 / 2) / sqrt(2 pi) at each grid
    point.  Spark adds the partial sums of all partitions afterwards, so no
    group is ever gathered in one task."""
    group = list(group)
    norm = 1.0 / math.sqrt(2.0 * math.pi)

    def run(batches):
        import numpy as np
        import pandas as pd

        k = np.arange(points, dtype=np.float64)
        for pdf in batches:
            if pdf.empty:
                continue
            codes = pdf.groupby(group, sort=False, dropna=False).ngroup().to_numpy()
            order = np.argsort(codes, kind="stable")
            codes = codes[order]
            x = pdf["_x"].to_numpy(dtype=np.float64)[order]
            c = pdf["_c"].to_numpy(dtype=np.float64)[order]
            lo = pdf["_lo"].to_numpy(dtype=np.float64)[order]
            step = (pdf["_hi"].to_numpy(dtype=np.float64)[order] - lo) / (points - 1)
            h = pdf["_h"].to_numpy(dtype=np.float64)[order]
            n_groups = int(codes[-1]) + 1
            acc = np.zeros((n_groups, points))
            for i in range(0, len(x), KERNEL_BLOCK):
                j = slice(i, i + KERNEL_BLOCK)
                grid = lo[j, None] + k[None, :] * step[j, None]
                z = (grid - x[j, None]) / h[j, None]
                contrib = c[j, None] * np.exp(-0.5 * z * z)
                block = codes[j]
                starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
                acc[block[starts]] += np.add.reduceat(contrib, starts, axis=0)
            first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
            keys = pdf[group].iloc[order[first]].reset_index(drop=True)
            out = keys.loc[keys.index.repeat(points)].reset_index(drop=True)
            out["grid_index"] = np.tile(np.arange(1, points + 1, dtype=np.int32), len(first))
            out["_k"] = (acc[codes[first]] * norm).reshape(-1)
            yield out

    return run
