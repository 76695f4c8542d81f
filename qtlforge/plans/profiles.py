"""Comparing expression between samples, tissues and genes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from qtlforge.functions.probability import normal_p, normal_quantile
from qtlforge.plans.dimensions import TAB
from qtlforge.plans.eqtls import adjusted_pvalues
from qtlforge.plans.expression import number_of
from qtlforge.plans.warehouse import Warehouse
from qtlforge.session import shared_dir

SIGNIFICANT_Q = 0.05
# Genes count as expressed in a slice when so many of its samples exceed this value.
EXPRESSED_RPKM, EXPRESSED_SHARE = 0.1, 0.2
PARTNERS = 10
BLOCK = 2048  # genes compared with so many others in a task,
CELLS = 1 << 22  # or fewer, if that would take more values than this
STRIP = 256  # genes of a block worked on together
LINES = 256  # matrix lines worked on together


def correlations(n, x, y, xx, yy, xy) -> np.ndarray:
    """Pearson correlations from counts and sums, to 9 decimals; NaN where either side is constant."""
    with np.errstate(all="ignore"):
        vx, vy = n * xx - x * x, n * yy - y * y
        # Sums of equal values may miss a variance of 0 by a rounding error.
        defined = (n > 1) & (vx > 1e-12 * n * xx) & (vy > 1e-12 * n * yy)
        return np.where(defined, np.round((n * xy - x * y) / np.sqrt(vx * vy), 9), np.nan)


@F.pandas_udf(DoubleType())
def _correlation(n: pd.Series, x: pd.Series, y: pd.Series, xx: pd.Series, yy: pd.Series, xy: pd.Series) -> pd.Series:
    return pd.Series(correlations(*(s.to_numpy() for s in (n, x, y, xx, yy, xy))))


SUMS = ["n", "x", "y", "xx", "yy", "xy"]


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The six sums of every column of ``x`` with every column of ``y``, over rows where both have a value."""
    a, b = ~np.isnan(x), ~np.isnan(y)
    x, y, a, b = np.where(a, x, 0), np.where(b, y, 0), a.astype(float), b.astype(float)
    return np.stack([a.T @ b, x.T @ b, a.T @ y, (x * x).T @ b, a.T @ (y * y), x.T @ y])


def _leave_one_out(values: np.ndarray, tissues: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The sums (6, samples, tissues) of samples with tissue profiles, over some lines of a matrix."""
    member = (tissues[:, None] == known).astype(float)
    held = ~np.isnan(values)
    total, count = np.where(held, values, 0) @ member, held @ member
    with np.errstate(invalid="ignore", divide="ignore"):
        sums = _products(values, total / count)
        # A sample is no part of the profile that it is compared with.
        own = np.flatnonzero(member.any(axis=1))
        at = member[own].argmax(axis=1)
        x = values[:, own]
        others = (total[:, at] - np.where(held[:, own], x, 0)) / (count[:, at] - held[:, own])
    both = held[:, own] & ~np.isnan(others) & np.isfinite(others)
    x, y = np.where(both, x, 0), np.where(both, others, 0)
    sums[:, own, at] = [both.sum(0), x.sum(0), y.sum(0), (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)]
    return sums


def check_sample_tissues(wh: Warehouse) -> DataFrame:
    """The tissue whose other samples every matrix sample resembles most.

    A matrix times its tissue profiles gives all correlations at once.  Tasks multiply
    some lines each, and the sums are added up."""
    tissues = wh.table("sample_tissue_map").select("source_name", "sample_id", "tissue_id")
    samples = wh.table("matrix_samples").join(tissues, ["source_name", "sample_id"])
    # One row for each matrix: its samples' tissues in the order of its columns, 0 for none.
    columns = samples.groupBy("file_path").agg(F.array_sort(F.collect_list(F.struct("sample_pos", F.coalesce("tissue_id", F.lit(0)).alias("t")))).alias("_c"))
    cells = F.transform("_c", lambda c: number_of(F.get(F.col("_f"), c.sample_pos)))
    scaled = F.transform(cells, lambda v: F.when((v >= 0) & (v < float("inf")), F.log2(1 + v)))
    lines = wh.gene_lines().select("file_path", F.split("line", TAB, -1).alias("_f")).join(columns, "file_path")
    lines = lines.select("file_path", F.transform("_c", lambda c: c.t.cast("int")).alias("tissues"), scaled.alias("x"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for whole in batches:
            for k in range(0, len(whole), LINES):
                part = whole.slice(k, LINES).to_pandas()
                for path, rows in part.groupby("file_path"):
                    own = np.asarray(rows.tissues.iloc[0])
                    known = np.unique(own[own > 0])
                    sums = _leave_one_out(np.stack(rows.x).astype(float), own, known)
                    found[path] = known, sums + found[path][1] if path in found else sums
        for path, (known, sums) in found.items():
            place, tissue = (i.ravel() for i in np.indices(sums.shape[1:]))
            out = {"file_path": pa.array([path] * len(place)), "place": place.astype(np.int32), "closest_tissue_id": known[tissue].astype(np.int8)}
            yield pa.record_batch(out | {name: values.ravel() for name, values in zip(SUMS, sums)})

    parts = lines.mapInArrow(run, "file_path string, place int, closest_tissue_id tinyint, " + ", ".join(f"{c} double" for c in SUMS))
    sums = parts.groupBy("file_path", "place", "closest_tissue_id").agg(*(F.sum(c).alias(c) for c in SUMS))
    found = sums.select("file_path", "place", "closest_tissue_id", _correlation(*SUMS).alias("correlation")).where(~F.isnan("correlation"))
    best = found.groupBy("file_path", "place").agg(F.max(F.struct("correlation", -F.col("closest_tissue_id"), "closest_tissue_id")).alias("_b"))
    place = (F.row_number().over(Window.partitionBy("file_path").orderBy("sample_pos")) - 1).alias("place")
    out = samples.select("file_path", "sample_id", "tissue_id", place).join(best, ["file_path", "place"], "left")
    closest = F.col("_b.closest_tissue_id")
    return out.select("file_path", "sample_id", "tissue_id", closest.alias("closest_tissue_id"), "_b.correlation", (F.col("tissue_id") == closest).alias("agrees"))


def numbered_samples(fact_expr: DataFrame, key: list[str]) -> DataFrame:
    """The samples, numbered ``at`` = 0, 1, ...; short numbers stand for their names in large shuffles.

    Samples are few beside their values, so that one ordered window numbers them."""
    return fact_expr.select(*key).distinct().withColumn("at", F.row_number().over(Window.orderBy(*key)) - 1)


def gene_profiles(fact_expr: DataFrame, dim_gene: DataFrame) -> DataFrame:
    """Each gene's values as two lists: places of samples, the same for all genes, and log2(1 + RPKM)."""
    sample = ["source_id", "sample_id"]
    values = fact_expr.where("rpkm >= 0").join(dim_gene.select("gene_id", "ensembl_id"), "gene_id")
    values = values.join(F.broadcast(numbered_samples(fact_expr, sample)), sample).select("ensembl_id", "at", "rpkm")
    # A gene's values meet once, for both steps.
    values = values.repartition("ensembl_id").groupBy("ensembl_id", "at").agg(F.log2(1 + F.max("rpkm")).alias("x"))
    return values.groupBy("ensembl_id").agg(F.collect_list("at").alias("at"), F.collect_list("x").alias("x"))


def _gene_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The sums of :func:`_products`; of genes without gaps, most of them are known without a product."""
    a, b = ~np.isnan(x), ~np.isnan(y)
    some_a, some_b = np.flatnonzero(~a.all(axis=0)), np.flatnonzero(~b.all(axis=0))
    x, y = np.where(a, x, 0), np.where(b, y, 0)
    sums = np.empty((6, x.shape[1], y.shape[1]))
    sums[0] = np.minimum(a.sum(axis=0)[:, None], b.sum(axis=0))
    sums[1], sums[3] = x.sum(axis=0)[:, None], np.einsum("ij,ij->j", x, x)[:, None]
    sums[2], sums[4] = y.sum(axis=0), np.einsum("ij,ij->j", y, y)
    sums[5] = x.T @ y
    gaps_a, gaps_b = a[:, some_a].astype(float), b[:, some_b].astype(float)
    sums[0][np.ix_(some_a, some_b)] = gaps_a.T @ gaps_b
    sums[1][:, some_b], sums[3][:, some_b] = x.T @ gaps_b, (x * x).T @ gaps_b
    sums[2][some_a], sums[4][some_a] = gaps_a.T @ y, gaps_a.T @ (y * y)
    return sums


def _best(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the highest values of every row, the first ones among equals; NaN never counts."""
    found = np.where(np.isnan(found), -np.inf, found)
    least = np.partition(found, -PARTNERS, axis=1)[:, [-PARTNERS]] if found.shape[1] > PARTNERS else -np.inf
    row, column = np.nonzero((found >= least) & (found > -np.inf))
    order = np.lexsort((column, -found[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < PARTNERS
    return row[kept], column[kept]


def gene_blocks(listed: DataFrame) -> DataFrame:
    """The profiles as matrices of samples by genes, one row and one partition for each block of genes."""
    size = listed.agg(F.count(F.lit(1)).alias("genes"), F.coalesce(F.max(F.array_max("at")), F.lit(0)).alias("last")).first()
    width = size.last + 1
    blocks = 1 + size.genes // max(16, min(BLOCK, CELLS // width))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, columns = [], []
        for rows in batches:
            for name, at, x in zip(*rows.columns):
                column = np.full(width, np.nan)
                column[at.values.to_numpy()] = x.values.to_numpy()
                names.append(name.as_py())
                columns.append(column)
        if names:
            order = sorted(range(len(names)), key=names.__getitem__)
            matrix = np.stack([columns[i] for i in order], axis=1)
            yield pa.record_batch({"genes": pa.array([[names[i] for i in order]]), "x": pa.array([matrix.tobytes()], pa.binary())})

    dealt = listed.select("ensembl_id", "at", "x").repartitionById(blocks, F.pmod(F.xxhash64("ensembl_id"), F.lit(blocks)).cast("int"))
    return dealt.mapInArrow(pack, "genes array<string>, x binary")


def coexpressed_genes(wh: Warehouse) -> DataFrame:
    """The ten genes whose expression follows each gene's most closely, over all samples.

    Genes are compared block by block: a product of two blocks gives the correlations of
    all their pairs, of which only each gene's best partners leave the task.  The blocks are
    stored once, and every pair of them is read from there, so that no gene is copied
    for each block that it meets."""
    listed = wh.table("gene_profiles")
    shared_dir(listed.sparkSession)  # makes sure a checkpoint folder is known
    blocks = gene_blocks(listed).checkpoint()
    others = blocks.select(F.col("genes").alias("other_genes"), F.col("x").alias("other_x"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, x, partners, y in zip(*batch.columns):
                names, partners = (c.values.to_numpy(zero_copy_only=False).astype(str) for c in (names, partners))
                x, y = (np.frombuffer(m.as_buffer()).reshape(-1, len(c)) for m, c in ((x, names), (y, partners)))
                for k in range(0, len(names), STRIP):
                    genes = names[k : k + STRIP]
                    sums = _gene_products(x[:, k : k + STRIP], y)
                    found = np.where(sums[0] >= 3, correlations(*sums), np.nan)
                    found[genes[:, None] == partners] = np.nan
                    # Partners are in order of their ids, which decides among equal ones.
                    gene, best = _best(found)
                    yield pa.record_batch({"ensembl_id": pa.array(genes[gene], pa.string()), "partner_id": pa.array(partners[best], pa.string()), "correlation": found[gene, best]})

    # The hint reads each pair of partitions in a task of its own, without a shuffle or broadcast.
    pairs = blocks.crossJoin(others.hint("shuffle_replicate_nl")).mapInArrow(run, "ensembl_id string, partner_id string, correlation double")
    order = Window.partitionBy("ensembl_id").orderBy(F.desc("correlation"), "partner_id")
    ranked = pairs.withColumn("partner_rank", F.row_number().over(order)).where(F.col("partner_rank") <= PARTNERS)
    return ranked.select("ensembl_id", "partner_id", "partner_rank", "correlation")


def mean_rank(family: list[str], value: str) -> F.Column:
    """Rank of a value within its family from 1; equal values share the mean of their ranks."""
    ordered = Window.partitionBy(*family).orderBy(value)
    # A count in order reaches to the last of equal values, a rank is that of the first.
    return (F.rank().over(ordered) + F.count(F.lit(1)).over(ordered)) / 2


def normalise_expression(wh: Warehouse) -> DataFrame:
    """Normal scores of every expressed gene over the samples of its source and tissue.

    Ranks within a sample take out differences between samples; ranks within a gene then
    give every gene the same distribution.  Values are shuffled by gene, by sample and by
    gene again, each time with the sample's number instead of its name."""
    slice_ = ["source_id", "tissue_id"]
    sample, gene = [*slice_, "at"], [*slice_, "gene_id"]
    cells = wh.table("fact_expr")
    samples = numbered_samples(cells, [*slice_, "sample_id"])
    sizes = samples.groupBy(*slice_).agg(F.count("sample_id").alias("_samples"))
    rows = cells.join(F.broadcast(samples), [*slice_, "sample_id"]).select(*gene, "at", "rpkm")
    rows = rows.repartition(*gene).groupBy(*gene, "at").agg(F.max("rpkm").alias("rpkm"))
    expressed = F.count_if(F.col("rpkm") > EXPRESSED_RPKM).over(Window.partitionBy(*gene))
    kept = rows.withColumn("_n", expressed).join(F.broadcast(sizes), slice_).where(F.col("_n") >= F.col("_samples") * EXPRESSED_SHARE)
    share = lambda family, value: (mean_rank(family, value) - 0.5) / F.count(F.lit(1)).over(Window.partitionBy(*family))
    within = kept.select(*gene, "at", "rpkm").select(*gene, "at", share(sample, "rpkm").alias("_q"))
    scored = within.select(*gene, "at", share(gene, "_q").alias("_p")).join(F.broadcast(samples.select("at", "sample_id")), "at")
    return scored.select(*gene, "sample_id", normal_quantile("_p").alias("normal_score"))


def tissue_marker_genes(wh: Warehouse) -> DataFrame:
    """Genes expressed higher or lower in a tissue than in all others, by rank sums.

    A gene has one value for each sample, so its ranks are a bounded window."""
    values = wh.table("fact_expr").groupBy("gene_id", "rpkm", "tissue_id").agg(F.count(F.lit(1)).alias("_n"))
    gene = Window.partitionBy("gene_id")
    tied = F.sum("_n").over(Window.partitionBy("gene_id", "rpkm"))
    upto = F.sum("_n").over(gene.orderBy("rpkm"))
    ranked = values.withColumns({"_t": tied, "_rank": upto - (tied - 1) / 2})
    # Each group of ties is spread over its tissues, so t^3 - t is added up in shares.
    sums = ranked.groupBy("gene_id", "tissue_id").agg(
        F.sum("_n").alias("n_in"), F.sum(F.col("_n") * F.col("_rank")).alias("_r"), F.sum(F.col("_n") * (F.col("_t") * F.col("_t") - 1)).alias("_ties")
    )
    sums = sums.withColumns({"_all": F.sum("n_in").over(gene), "_ties": F.sum("_ties").over(gene)}).withColumn("n_out", F.col("_all") - F.col("n_in"))
    pairs = F.col("n_in") * F.col("n_out")
    sums = sums.where("n_out > 0").withColumn("auc", (F.col("_r") - F.col("n_in") * (F.col("n_in") + 1) / 2) / pairs)
    spread = F.sqrt(pairs / 12 * (F.col("_all") + 1 - F.col("_ties") / (F.col("_all") * (F.col("_all") - 1))))
    equal = F.col("_ties") == F.col("_all") * (F.col("_all") * F.col("_all") - 1)
    z = F.when(equal, 0.0).otherwise((F.col("auc") - 0.5) * pairs / F.when(~equal, spread))
    tested = adjusted_pvalues(sums.withColumn("pvalue", normal_p(z)), ["tissue_id"], "pvalue")
    side = F.when(F.col("qvalue") <= SIGNIFICANT_Q, F.when(F.col("auc") > 0.5, F.lit("higher")).otherwise(F.lit("lower")))
    return tested.select("gene_id", "tissue_id", "n_in", "n_out", "auc", "pvalue", "qvalue", side.alias("direction"))
