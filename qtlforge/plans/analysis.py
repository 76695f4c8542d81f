"""Analysis queries over a built warehouse.

Every function takes a :class:`~qtlforge.plans.warehouse.Warehouse` and
answers its question for every target at once (all genes, all SNPs, all
regions), carrying the target as a grouping key, so a genome-wide run is one
Spark job.  The queries also take targets of the caller's own (gene symbols, SNPs,
positions or regions), which become a filter on the fact scan.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qtlforge.functions import (
    arc_weight,
    association_score,
    gene_midpoint,
    gene_node,
    passes_score,
    point_weight,
    position_mb,
)
from qtlforge.functions.scores import GWAS_EPS
from qtlforge.operators.numbering import number_rows
from qtlforge.operators.ranges import band_join, in_reach, interval_overlap_join, point_in_interval_join
from qtlforge.operators.ranking import TOP_TISSUES, label_top_tissues, tissue_scores
from qtlforge.operators.stats import DENSITY_POINTS, approx_quartiles, box_plot, kernel_density
from qtlforge.plans import gwas
from qtlforge.plans.warehouse import Warehouse

# Default score threshold of the arc diagrams (-log10 p).
ARC_THRESHOLD = 4.0
# Distance (bases) within which an eQTL counts as near a SNP.
SNP_RADIUS = 50
PROTEIN_CODING = "protein_coding"
# The uniform-null density is drawn for p below this cutoff.
NULL_CUTOFF = 0.01


# Regions of the caller's own: (chromosome, first base, last base), or a table like ``search_regions``.
Regions = DataFrame | list[tuple[int | str, int, int]] | None

# Length of chromosome that one range of a scan filter covers at most.
TILE = 10_000_000


# --- targets -----------------------------------------------------------------

def _regions(wh: Warehouse, regions: Regions) -> DataFrame:
    """The given regions (a list is numbered from 1) in the form of the
    delivered ``search_regions``, or those."""
    delivered = wh.inputs.search_regions
    if regions is None:
        return delivered
    if isinstance(regions, list):
        rows = [(i, str(c), start, end) for i, (c, start, end) in enumerate(regions, 1)]
        regions = wh.spark.createDataFrame(rows, "region long, chromosome string, start_pos long, end_pos long")
    return regions.select(*(F.col(f.name).cast(f.dataType) for f in delivered.schema))


def _within(chromosome: str, start: Column, end: Column, spans: DataFrame) -> Column:
    """A filter of literals on the fact's chromosome and position that keeps
    every row inside ``spans``, so the scan skips folders and row groups.

    Spans are merged to one range per chromosome and tile: a few hundred
    ranges at most, however many spans there are."""
    spans = spans.select(F.col(chromosome).try_cast("int").alias("c"), start.cast("long").alias("a"), end.cast("long").alias("b"))
    spans = spans.where("c between 1 and 22 and a <= b").select("c", F.greatest("a", F.lit(0)).alias("a"), F.least("b", F.lit(2**31 - 1)).alias("b"))
    tiles = spans.withColumn("t", F.explode(F.expr(f"sequence(a div {TILE}, greatest(a, b) div {TILE})")))
    ranges = tiles.groupBy("c", "t").agg(
        F.min(F.greatest("a", F.col("t") * TILE)).alias("a"), F.max(F.least("b", (F.col("t") + 1) * TILE - 1)).alias("b")
    )
    found = [(F.col("chromosome") == r.c) & F.col("build_37_pos").between(r.a, r.b) for r in ranges.orderBy("c", "t").collect()]
    return reduce(Column.__or__, found, F.lit(False))


def _within_regions(regions: DataFrame) -> Column:
    return _within("chromosome", F.col("start_pos"), F.col("end_pos"), regions)


# --- gene-centred ------------------------------------------------------------

def _gene_rows(wh: Warehouse) -> DataFrame:
    genes = wh.table("dim_gene").select("gene_id", "gene_symbol")
    return wh.table("fact_qtl").join(genes, "gene_id", "inner").withColumn("target", F.upper("gene_symbol"))


def gene_tissue_ranks(wh: Warehouse) -> DataFrame:
    """Best p-value, row count and rank of every tissue of every gene symbol."""
    ranks = tissue_scores(_gene_rows(wh), ["target"])
    return ranks.select(
        F.col("target").alias("gene_symbol"),
        "tissue_id",
        "tissue_score",
        "n_rows",
        F.col("tissue_rank").cast("int"),
        (F.col("tissue_rank") <= TOP_TISSUES).alias("is_named"),
    )


def _only_targets(rows: DataFrame, genes: DataFrame | list[str] | None, wh: Warehouse | None = None) -> DataFrame:
    """Rows of the given gene symbols (compared upper-cased), or all rows.

    For a list of symbols the matching gene ids are read from the dimension
    (at most a few rows per symbol) and given to the fact scan as a literal
    filter: gene ids follow genomic order and fact files are sorted by
    position, so Parquet row-group statistics skip most of the fact."""
    if genes is None:
        return rows
    if isinstance(genes, list):
        wanted = [g.upper() for g in genes]
        if wh is not None:
            rows = rows.where(F.col("gene_id").isin(*_gene_ids(wh, genes)))
        return rows.where(F.col("target").isin(*wanted))
    wanted_df = genes.select(F.upper(F.col(genes.columns[0])).alias("target")).distinct()
    return rows.join(wanted_df, "target", "left_semi")


def gene_qtls(wh: Warehouse, genes: DataFrame | list[str] | None = None, top_k: int = TOP_TISSUES) -> DataFrame:
    """All eQTLs of every gene symbol with tissue labels; tissues beyond the
    ``top_k`` best of the symbol get the broad label 'Other'.

    ``genes`` (a list of symbols or a one-column DataFrame) restricts the
    targets; ranks are per target, so restricting changes no value.  The rows of
    listed symbols come with the smallest p-value first."""
    rows = _only_targets(_gene_rows(wh), genes, wh)
    ranks = tissue_scores(rows, ["target"]).select("target", "tissue_id", "tissue_rank")
    tissues = wh.table("dim_tissue")
    out = (
        rows.join(ranks, ["target", "tissue_id"], "inner")
        .join(tissues, "tissue_id", "inner")
        .select(
            "gene_symbol", "chromosome", "build_37_pos", "A1", "A2", "pvalue",
            label_top_tissues(k=top_k).alias("smts"), "smtsd", F.col("tissue_rank").cast("int"),
        )
    )
    return out.orderBy("pvalue", "chromosome", "build_37_pos") if isinstance(genes, list) else out


def locus_track_points(wh: Warehouse) -> DataFrame:
    """Plot points of every gene's eQTL list."""
    return gene_qtls(wh).select(
        "gene_symbol", "chromosome", "build_37_pos", "pvalue",
        position_mb(F.col("build_37_pos")).alias("position_mb"),
        association_score(F.col("pvalue")).alias("score"),
        point_weight(F.col("pvalue")).alias("weight"),
        F.col("smts").alias("label"),
        "smtsd",
    )


def locus_track_genes(wh: Warehouse) -> DataFrame:
    """Protein-coding genes overlapping each gene's eQTL extent."""
    extents = _gene_rows(wh).groupBy("gene_symbol", "chromosome").agg(
        F.min("build_37_pos").alias("extent_start"), F.max("build_37_pos").alias("extent_end")
    ).withColumn("_chrom", F.col("chromosome").cast("string"))
    ann = wh.inputs.gene_annotation.where(F.col("gene_biotype") == PROTEIN_CODING).select(
        "ensembl_gene_id", "hgnc_symbol", "chromosome_name", "start_position", "end_position"
    )
    pairs = interval_overlap_join(
        extents, ann, "_chrom", "extent_start", "extent_end", "chromosome_name", "start_position", "end_position"
    )
    return pairs.select(
        "gene_symbol", "chromosome", "extent_start", "extent_end",
        "ensembl_gene_id", "hgnc_symbol", "start_position", "end_position",
    )


def variant_summary(wh: Warehouse, positions: list[tuple[int, int]] | None = None) -> DataFrame:
    """Best p-value per variant position and gene symbol, over all tissues,
    alleles and sources; of every variant, or of those at the given
    (chromosome, position) pairs."""
    rows = _gene_rows(wh)
    if positions is not None:
        wanted = wh.spark.createDataFrame(positions, "chromosome tinyint, build_37_pos int")
        rows = rows.where(_within("chromosome", F.col("build_37_pos"), F.col("build_37_pos"), wanted))
        rows = rows.join(wanted, ["chromosome", "build_37_pos"], "left_semi")
    return rows.groupBy("chromosome", "build_37_pos", "gene_symbol").agg(
        F.min("pvalue").alias("min_pvalue"), F.count(F.lit(1)).alias("n_rows")
    )


def qtl_significance(wh: Warehouse) -> DataFrame:
    """Display scores of every loaded association."""
    p = F.col("pvalue")
    return wh.table("fact_qtl").select(
        "gene_id", "tissue_id", "source_id", "chromosome", "build_37_pos", "pvalue",
        position_mb(F.col("build_37_pos")).alias("position_mb"),
        association_score(p).alias("score"),
        point_weight(p).alias("point_weight"),
        arc_weight(p).alias("arc_weight"),
    )


PREVIEW_ORDER = ["gene_id", "tissue_id", "source_id", "chromosome", "build_37_pos", "A1", "A2", "pvalue", "beta", "tstat"]


def preview_table(wh: Warehouse, n: int = 10) -> DataFrame:
    """The first ``n`` fact rows in a total, repeatable order (a top-k, so
    only ``n`` rows per task ever leave the scan)."""
    order = [F.col(c).asc_nulls_last() for c in PREVIEW_ORDER]
    first = wh.table("fact_qtl").orderBy(*order).limit(n)
    numbered = first.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("row_no", *PREVIEW_ORDER[:5], "A1", "A2", "beta", "tstat", "pvalue")


def gene_midpoints(wh: Warehouse) -> DataFrame:
    mid = gene_midpoint(F.col("start_pos"), F.col("end_pos"))
    return wh.table("dim_gene").select(
        "gene_id", "gene_symbol", "chromosome", mid.alias("gene_midpoint"), gene_node(mid).alias("gene_node")
    )


def score_density(wh: Warehouse) -> DataFrame:
    """Kernel density of -log10(p) per gene symbol on a 512-point grid."""
    rows = _gene_rows(wh).where(F.col("pvalue") > 0).select("gene_symbol", (-F.log10("pvalue")).alias("x"))
    return kernel_density(rows, ["gene_symbol"], "x")


# --- region-centred ----------------------------------------------------------

def _fact_keyed(df: DataFrame, chrom: str) -> DataFrame:
    """``df`` with its chromosome in the fact's type (tinyint; 1-22 fit), so a
    join on it compares the fact's partition column as stored, without a cast
    on the fact side."""
    return df.withColumn(chrom, F.col(chrom).try_cast("tinyint"))


def region_qtls(wh: Warehouse, regions: Regions = None) -> DataFrame:
    """eQTLs whose variant lies in each search region, with gene midpoints."""
    wanted = _regions(wh, regions)
    fact = wh.table("fact_qtl").where(_within_regions(wanted)).select("gene_id", "chromosome", "build_37_pos", "pvalue")
    regions = _fact_keyed(gwas.regions_renamed(wanted), "r_chromosome")
    hits = point_in_interval_join(fact, regions, "chromosome", "build_37_pos", "r_chromosome", "r_start", "r_end")
    genes = wh.table("dim_gene").select(
        "gene_id", "gene_symbol", gene_midpoint(F.col("start_pos"), F.col("end_pos")).alias("gene_midpoint")
    )
    return hits.join(genes, "gene_id", "inner").select(
        "region", "gene_symbol", "gene_midpoint", "chromosome", "build_37_pos", "pvalue"
    )


def browse_region(wh: Warehouse, chromosome: int, start: int, end: int) -> DataFrame:
    """The genes linked to the variants from ``start`` to ``end``, with their best tissue.

    Rows are numbered both by p-value, the strongest first, and along the chromosome.
    With ``start`` = ``end`` this looks up one position."""
    inside = (F.col("chromosome") == chromosome) & F.col("build_37_pos").between(start, end)
    rows = wh.table("fact_qtl").where(inside).join(wh.table("dim_gene").select("gene_id", "gene_symbol"), "gene_id")
    best = F.min(F.struct("pvalue", "tissue_id"))
    hits = rows.groupBy("chromosome", "build_37_pos", "gene_symbol").agg(
        best["pvalue"].alias("min_pvalue"), best["tissue_id"].alias("tissue_id"), F.count_distinct("tissue_id").alias("n_tissues")
    )
    named = hits.join(wh.table("dim_tissue"), "tissue_id").select(
        "chromosome", "build_37_pos", "gene_symbol", "min_pvalue", "smtsd", "n_tissues"
    )
    place = ["build_37_pos", "gene_symbol"]
    return number_rows(number_rows(named, ["min_pvalue", *place], name="pvalue_order"), place, name="variant_order")


def qtl_arcs(wh: Warehouse, threshold: float = ARC_THRESHOLD, regions: Regions = None) -> DataFrame:
    """Weighted arcs from gene midpoint to variant for eQTLs above the score
    threshold, per search region."""
    p = F.col("pvalue")
    node = gene_node(F.col("gene_midpoint"))
    return region_qtls(wh, regions).where(passes_score(p, threshold)).select(
        "region", "gene_symbol", "gene_midpoint",
        node.alias("gene_node"),
        "build_37_pos", "pvalue",
        (node.cast("double") / F.lit(1e6)).alias("gene_mb"),
        position_mb(F.col("build_37_pos")).alias("variant_mb"),
        association_score(p).alias("score"),
        arc_weight(p).alias("weight"),
    )


def qtl_arc_labels(wh: Warehouse, threshold: float = ARC_THRESHOLD, regions: Regions = None) -> DataFrame:
    """One label per distinct gene midpoint and region: the smallest symbol."""
    return qtl_arcs(wh, threshold, regions).groupBy("region", "gene_midpoint").agg(
        F.min("gene_symbol").alias("label"), F.count(F.lit(1)).alias("n_arcs")
    ).select("region", "gene_midpoint", gene_node(F.col("gene_midpoint")).alias("gene_node"), "label", "n_arcs")


def qtl_arcs_in_window(
    wh: Warehouse, threshold: float = ARC_THRESHOLD, regions: Regions = None, by_variant: bool = False
) -> DataFrame:
    """Arcs whose gene node and variant both lie in their region, numbered per
    region by gene node, variant, symbol and p-value, or by variant first."""
    windows = gwas.regions_renamed(_regions(wh, regions)).select("region", "r_start", "r_end")
    ends = ["build_37_pos", "gene_node"] if by_variant else ["gene_node", "build_37_pos"]
    arcs = qtl_arcs(wh, threshold, regions).join(windows, "region", "inner").where(
        F.col("gene_node").between(F.col("r_start"), F.col("r_end"))
        & F.col("build_37_pos").between(F.col("r_start"), F.col("r_end"))
    ).select("region", "gene_symbol", "gene_node", "build_37_pos", "pvalue", "score", "weight")
    numbered = number_rows(
        arcs, order_by=[*ends, "gene_symbol", "pvalue"], partition_by=["region"], name="edge_order"
    )
    return numbered.select(
        "region", F.col("edge_order").cast("int"), "gene_symbol", "gene_node", "build_37_pos", "pvalue", "score", "weight"
    )


def region_extents(wh: Warehouse, regions: Regions = None) -> DataFrame:
    """First and last eQTL position, rows and genes of each search region."""
    return region_qtls(wh, regions).groupBy("region").agg(
        F.min("build_37_pos").alias("first_pos"),
        F.max("build_37_pos").alias("last_pos"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("gene_symbol").alias("n_genes"),
    )


def genes_in_regions(wh: Warehouse, regions: Regions = None) -> DataFrame:
    """Annotated genes (all biotypes) overlapping each search region."""
    regions = gwas.regions_renamed(_regions(wh, regions)).withColumn("_chrom", F.col("r_chromosome").cast("string"))
    ann = wh.inputs.gene_annotation.select(
        "ensembl_gene_id", "hgnc_symbol", "gene_biotype", "chromosome_name", "start_position", "end_position"
    )
    pairs = interval_overlap_join(regions, ann, "_chrom", "r_start", "r_end", "chromosome_name", "start_position", "end_position")
    return pairs.select("region", "ensembl_gene_id", "hgnc_symbol", "gene_biotype", "start_position", "end_position")


# --- SNP-centred ---------------------------------------------------------------

def _rsid_targets(wh: Warehouse, snps: DataFrame | list[str] | None = None) -> DataFrame:
    """Distinct rsIDs of the uploads (or the given ones) at each of their
    distinct autosomal placements (a placement listed twice counts once)."""
    if snps is None:
        targets = wh.inputs.gwas_stats.where(F.col("snp").startswith("rs")).select("snp").distinct()
    elif isinstance(snps, list):
        targets = wh.spark.createDataFrame([(s,) for s in snps], "snp string").distinct()
    else:
        targets = snps.select(F.col(snps.columns[0]).alias("snp")).distinct()
    placed = gwas.placed_snps(wh.inputs.snp_positions).distinct()
    return targets.join(placed, "snp", "inner")


def _qtl_sites(rows: DataFrame) -> DataFrame:
    """Per variant position and gene symbol: row count and best p-value.
    Pre-aggregating shrinks the fact before any join on position."""
    return rows.groupBy("chromosome", "build_37_pos", "gene_symbol").agg(
        F.count(F.lit(1)).alias("_n"), F.min("pvalue").alias("_minp")
    )


def _rows_near(placed: DataFrame, radius: int) -> Column:
    """The scan filter for rows within ``radius`` bases of placed SNPs."""
    return _within("s_chrom", F.col("s_pos") - radius, F.col("s_pos") + radius, placed)


def genes_near_snp(wh: Warehouse, radius: int = SNP_RADIUS, snps: DataFrame | list[str] | None = None) -> DataFrame:
    """Gene symbols with an eQTL within ``radius`` bases of each rsID of the
    uploads, or of the given ``snps``."""
    placed = _rsid_targets(wh, snps).select("snp", F.col("chromosome").alias("s_chrom"), F.col("pos").alias("s_pos"))
    rows = in_reach(_gene_rows(wh), placed, "chromosome", "build_37_pos", "s_chrom", "s_pos", radius)
    if snps is not None:
        rows = rows.where(_rows_near(placed, radius))
    pairs = band_join(placed, _qtl_sites(rows), "s_chrom", "s_pos", "chromosome", "build_37_pos", radius)
    return pairs.select("snp", "gene_symbol").distinct()


def snp_qtls(wh: Warehouse, snps: DataFrame | list[str] | None = None, top_k: int = TOP_TISSUES) -> DataFrame:
    """eQTLs at exactly each rsID's position (the uploads' rsIDs, or the
    given ``snps``), tissues ranked per SNP."""
    placed = _rsid_targets(wh, snps).select("snp", F.col("chromosome").alias("s_chrom"), F.col("pos").alias("s_pos"))
    fact = wh.table("fact_qtl")
    if snps is not None:
        fact = fact.where(_rows_near(placed, 0))
    rows = fact.join(
        placed, (fact["chromosome"] == placed["s_chrom"]) & (fact["build_37_pos"] == placed["s_pos"]), "inner"
    ).join(wh.table("dim_gene").select("gene_id", "gene_symbol"), "gene_id", "inner")
    ranks = tissue_scores(rows, ["snp"]).select("snp", "tissue_id", "tissue_rank")
    return (
        rows.join(ranks, ["snp", "tissue_id"], "inner")
        .join(wh.table("dim_tissue"), "tissue_id", "inner")
        .select(
            "snp", "gene_symbol", "chromosome", "build_37_pos", "A1", "A2", "pvalue",
            label_top_tissues(k=top_k).alias("smts"), "smtsd", F.col("tissue_rank").cast("int"),
        )
    )


def qtls_near_gwas_snps(wh: Warehouse, radius: int = SNP_RADIUS) -> DataFrame:
    """For every located GWAS position: eQTL rows, genes and best p within ``radius``."""
    positions = wh.table("gwas_located").select(
        "study", F.col("chromosome").alias("g_chrom"), F.col("pos").alias("g_pos")
    ).distinct()
    rows = in_reach(_gene_rows(wh), positions, "chromosome", "build_37_pos", "g_chrom", "g_pos", radius)
    pairs = band_join(positions, _qtl_sites(rows), "g_chrom", "g_pos", "chromosome", "build_37_pos", radius)
    return pairs.groupBy("study", F.col("g_chrom").alias("chromosome"), F.col("g_pos").alias("pos")).agg(
        F.sum("_n").alias("n_qtls"), F.count_distinct("gene_symbol").alias("n_genes"), F.min("_minp").alias("min_qtl_pvalue")
    )


# --- GWAS peaks ------------------------------------------------------------------

def region_lead_snps(wh: Warehouse, regions: Regions = None) -> DataFrame:
    """The lead SNP of every study in each search region."""
    return gwas.region_lead_snps(wh.table("gwas_located"), _regions(wh, regions))


def gwas_track(wh: Warehouse, regions: Regions = None) -> DataFrame:
    """GWAS plot points of every study in each search region."""
    return gwas.gwas_track(wh.table("gwas_located"), _regions(wh, regions))


def _peak_rows(wh: Warehouse, regions: Regions) -> DataFrame:
    """eQTL rows strictly inside each (study, region) peak window."""
    # The delivered regions' windows are a written table, whose size the planner knows.
    windows = wh.table("peak_windows") if regions is None else gwas.peak_windows(wh.table("gwas_located"), _regions(wh, regions))
    windows = windows.withColumnRenamed("chromosome", "w_chrom")
    # A window lies inside its region.
    rows = _gene_rows(wh).where(_within_regions(_regions(wh, regions)))
    return point_in_interval_join(
        rows.select("chromosome", "build_37_pos", "gene_symbol", "pvalue"), windows,
        "chromosome", "build_37_pos", "w_chrom", "window_start", "window_end", strict=True,
    )


def peak_gene_counts(wh: Warehouse, regions: Regions = None) -> DataFrame:
    """eQTL rows per gene symbol strictly inside each lead SNP's peak window."""
    keys = ["study", "region", "lead_pos", "window_start", "window_end", "gene_symbol"]
    return _peak_rows(wh, regions).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_qtls"))


def peak_density_vs_null(wh: Warehouse, cutoff: float = NULL_CUTOFF, regions: Regions = None) -> DataFrame:
    """Kernel densities of eQTL scores per gene under each peak, on a grid
    shared by the (study, region), plus the exact density of a uniform null."""
    rows = _peak_rows(wh, regions).where(F.col("pvalue") > 0).select(
        "study", "region", "gene_symbol", (-F.log10("pvalue")).alias("x")
    )
    dens = kernel_density(rows, ["study", "region", "gene_symbol"], "x", grid_group=["study", "region"])
    genes = dens.select("study", "region", F.col("gene_symbol").alias("series"), "grid_index", "x", "density")
    # The same grid, from the range of the genes that have a density.
    spans = rows.groupBy("study", "region", "gene_symbol").agg(F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    spans = spans.where("n >= 2").groupBy("study", "region").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    step = (F.col("hi") - F.col("lo")) / F.lit(DENSITY_POINTS - 1)
    grid = spans.withColumn("grid_index", F.explode(F.sequence(F.lit(1), F.lit(DENSITY_POINTS)))).select(
        "study", "region", "grid_index", (F.col("lo") + (F.col("grid_index") - 1).cast("double") * step).alias("x")
    )
    threshold = -math.log10(cutoff)
    null = grid.select(
        "study", "region", F.lit("the null").alias("series"), "grid_index", "x",
        F.when(
            F.col("x") > F.lit(threshold),
            F.lit(math.log(10)) * F.pow(F.lit(10.0), -F.col("x")) / F.lit(cutoff),
        ).otherwise(F.lit(0.0)).alias("density"),
    )
    return genes.unionByName(null)


def gwas_qtl_overlay(
    wh: Warehouse, threshold: float = ARC_THRESHOLD, zoom: tuple[float, float] | None = None, regions: Regions = None
) -> DataFrame:
    """GWAS points and eQTL arcs of every (study, region) on one megabase axis,
    stacked as two tracks and never joined to each other.

    ``zoom`` = (lo_mb, hi_mb) narrows both tracks to the open interval: points
    strictly inside, arcs with both ends strictly inside."""
    points = gwas_track(wh, regions).select(
        "study", "region", F.lit("gwas").alias("track"), "snp", F.lit(None).cast("string").alias("gene_symbol"),
        F.col("position_mb").alias("x_mb"), F.lit(None).cast("double").alias("x2_mb"), "score",
    )
    studies = wh.inputs.gwas_stats.select("study").distinct()
    # Every (study, region) pair: both lists are short reference lists.
    pairs = studies.crossJoin(_regions(wh, regions).select("region"))
    arcs = qtl_arcs(wh, threshold, regions).join(pairs, "region", "inner").select(
        "study", "region", F.lit("eqtl").alias("track"), F.lit(None).cast("string").alias("snp"), "gene_symbol",
        F.col("gene_mb").alias("x_mb"), F.col("variant_mb").alias("x2_mb"), "score",
    )
    if zoom is not None:
        lo, hi = (F.lit(float(v)) for v in zoom)
        points = points.where((F.col("x_mb") > lo) & (F.col("x_mb") < hi))
        arcs = arcs.where((F.col("x_mb") > lo) & (F.col("x_mb") < hi) & (F.col("x2_mb") > lo) & (F.col("x2_mb") < hi))
    return points.unionByName(arcs)


# --- expression --------------------------------------------------------------------

def _gene_ids(wh: Warehouse, genes: list[str]) -> list[int]:
    """The dimension's gene ids of the listed symbols (ignoring case): a few
    rows per symbol, read once to become a literal filter on a fact scan."""
    wanted = [g.upper() for g in genes]
    dim = wh.table("dim_gene").where(F.upper("gene_symbol").isin(*wanted))
    return [r[0] for r in dim.select("gene_id").collect()]


def gene_expression(wh: Warehouse, genes: list[str] | None = None) -> DataFrame:
    """Every expression fact row with its gene and tissue attributes, or only
    those of the listed gene symbols (ignoring case)."""
    fact = wh.table("fact_expr")
    if genes is not None:
        fact = fact.where(F.col("gene_id").isin(*_gene_ids(wh, genes)))
    genes_dim = wh.table("dim_gene").select("gene_id", "gene_symbol", "chromosome", "gene_biotype")
    return (
        fact
        .join(genes_dim, "gene_id", "inner")
        .join(wh.table("dim_tissue"), "tissue_id", "inner")
        .select(
            "gene_id", "gene_symbol", "chromosome", "gene_biotype", "source_id", "sample_id", "rpkm",
            "tissue_id", "smts", "smtsd",
        )
    )


def expression_boxplot(wh: Warehouse, genes: list[str] | None = None) -> DataFrame:
    """Box-plot numbers of every gene's (or the listed genes') expression per
    tissue: interpolated quartiles, whiskers within 1.5 IQR, outlier count."""
    rows = gene_expression(wh, genes).select("gene_symbol", "tissue_id", "rpkm")
    box = box_plot(rows, ["gene_symbol", "tissue_id"], "rpkm")
    return box.join(wh.table("dim_tissue").select("tissue_id", "smtsd"), "tissue_id", "inner").select(
        "gene_symbol", "tissue_id", "smtsd", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


def expression_quantiles_approx(wh: Warehouse, genes: list[str] | None = None) -> DataFrame:
    """Approximate expression quartiles per gene and tissue from mergeable
    sketches (rank error at most n / 10,000), for very large groups."""
    rows = gene_expression(wh, genes).select("gene_symbol", "tissue_id", "rpkm")
    return approx_quartiles(rows, ["gene_symbol", "tissue_id"], "rpkm")


def expression_tissue_rollup(wh: Warehouse) -> DataFrame:
    """Count, mean and median expression per gene at the detailed tissue,
    broad tissue and all-tissue levels (one grouping-sets aggregation)."""
    rows = gene_expression(wh).select("gene_symbol", "smts", "smtsd", "rpkm")
    sets = [["gene_symbol", "smts", "smtsd"], ["gene_symbol", "smts"], ["gene_symbol"]]
    agg = rows.groupingSets(sets, "gene_symbol", "smts", "smtsd").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n"),
        F.avg("rpkm").alias("mean_rpkm"),
        F.percentile(F.col("rpkm"), 0.5).alias("median_rpkm"),
    )
    level = F.when(F.col("_gid") == 0, F.lit("detailed")).when(F.col("_gid") == 1, F.lit("broad")).otherwise(F.lit("all"))
    # grouping_id bits follow (gene_symbol, smts, smtsd): 0 detailed, 1 broad, 3 all.
    return agg.select("gene_symbol", level.alias("level"), "smts", "smtsd", "n", "mean_rpkm", "median_rpkm")


def qtl_tissue_coverage(wh: Warehouse) -> DataFrame:
    """Per (source, tissue): association rows, genes and variant positions
    loaded, next to the expression samples and genes loaded, so a load can be
    checked tissue by tissue.  A slice loaded into only one fact shows zeros
    for the other."""
    slice_ = ["source_id", "tissue_id"]

    def different(fact: DataFrame, keys: list[str], name: str) -> DataFrame:
        """Different keys per slice, and the rows that have them."""
        found = fact.groupBy(*slice_, *keys).agg(F.count(F.lit(1)).alias("_n"))
        return found.groupBy(*slice_).agg(F.count(F.lit(1)).alias(name), F.sum("_n").alias("_rows"))

    fact, cells = wh.table("fact_qtl"), wh.table("fact_expr")
    qtl = different(fact, ["gene_id"], "qtl_genes").withColumnRenamed("_rows", "qtl_rows")
    qtl = qtl.join(different(fact, ["chromosome", "build_37_pos"], "qtl_variants").drop("_rows"), slice_)
    expr = different(cells, ["sample_id"], "expr_samples").drop("_rows")
    expr = expr.join(different(cells, ["gene_id"], "expr_genes").drop("_rows"), slice_)
    counts = ["qtl_rows", "qtl_genes", "qtl_variants", "expr_samples", "expr_genes"]
    both = qtl.join(expr, ["source_id", "tissue_id"], "full_outer")
    return both.join(wh.table("dim_tissue"), "tissue_id", "left").select(
        "source_id", "tissue_id", "smts", "smtsd", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def qtl_gene_offsets(wh: Warehouse) -> DataFrame:
    """Every loaded association with the signed distance from its variant to
    its gene's start and end, and whether the variant lies inside the gene:
    the cis-window check of a load."""
    genes = wh.table("dim_gene").select("gene_id", "gene_symbol", "start_pos", "end_pos")
    pos = F.col("build_37_pos").cast("bigint")
    return wh.table("fact_qtl").join(genes, "gene_id", "inner").select(
        "gene_id", "gene_symbol", "tissue_id", "source_id", "chromosome", "build_37_pos", "pvalue",
        (pos - F.col("start_pos")).alias("offset_from_start"),
        (pos - F.col("end_pos")).alias("offset_from_end"),
        pos.between(F.col("start_pos"), F.col("end_pos")).alias("inside_gene"),
    )


def expression_specificity(wh: Warehouse) -> DataFrame:
    """How tissue-specific each gene's expression is: the tau index over its
    tissues' median expression on a log scale.

    Per gene symbol and detailed tissue, y = log2(1 + median RPKM); with n
    tissues and y_max the largest, tau = sum(1 - y / y_max) / (n - 1): 0 for
    even expression, 1 for expression in one tissue only.  tau is NULL for a
    gene seen in one tissue or not expressed anywhere (y_max = 0).  The top
    tissue is the one with the largest median (lowest tissue_id on ties)."""
    medians = (
        gene_expression(wh)
        .groupBy("gene_symbol", "tissue_id", "smtsd")
        .agg(F.percentile(F.col("rpkm"), 0.5).alias("median_rpkm"))
        .withColumn("_y", F.log2(F.lit(1.0) + F.greatest(F.col("median_rpkm"), F.lit(0.0))))
    )
    top = F.min(F.struct((-F.col("median_rpkm")).alias("_neg"), F.col("tissue_id"), F.col("smtsd")))
    per_gene = medians.groupBy("gene_symbol").agg(
        F.count(F.lit(1)).alias("n_tissues"),
        F.max("_y").alias("_ymax"),
        F.sum("_y").alias("_ysum"),
        top.alias("_top"),
    )
    tau = F.when(
        (F.col("n_tissues") > 1) & (F.col("_ymax") > 0),
        (F.col("n_tissues") - F.col("_ysum") / F.col("_ymax")) / (F.col("n_tissues") - 1),
    )
    return per_gene.select(
        "gene_symbol", "n_tissues",
        F.col("_top.smtsd").alias("top_tissue"),
        (-F.col("_top._neg")).alias("top_median_rpkm"),
        tau.alias("tau"),
    )
