"""GWAS uploads: chromosome labels, rsID placement, validation, and the
per-study, per-region tracks, leads and peak windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtlforge.functions import autosome_number, bare_chromosome, prefixed_chromosome
from qtlforge.functions.scores import GWAS_EPS, association_score, position_mb
from qtlforge.operators.ranges import point_in_interval_join

# Half-width of the peak window around the lead SNP, in bases.
PEAK_FLANK = 20_000


def chromosome_labels(gwas_stats: DataFrame, snp_positions: DataFrame) -> DataFrame:
    """Every distinct chromosome label of the uploads and SNP positions, in
    both forms and as an autosome number (NULL for X, Y, MT and contigs)."""
    labels = (
        gwas_stats.select(F.col("chr").alias("label"))
        .union(snp_positions.select(F.col("chrom").alias("label")))
        .where(F.col("label").isNotNull())
        .distinct()
    )
    return labels.select(
        "label",
        bare_chromosome(F.col("label")).alias("bare"),
        prefixed_chromosome(F.col("label")).alias("prefixed"),
        autosome_number(F.col("label")).alias("chromosome"),
    )


def placed_snps(snp_positions: DataFrame) -> DataFrame:
    """rsID positions on autosomes: (snp, chromosome, pos)."""
    return snp_positions.select(
        "snp", autosome_number(F.col("chrom")).alias("chromosome"), "pos"
    ).where(F.col("chromosome").isNotNull())


def locate_gwas_snps(gwas_stats: DataFrame, snp_positions: DataFrame) -> DataFrame:
    """Every GWAS row with a numeric chromosome and position: its own columns
    when both are present, else every autosomal placement of its rsID."""
    own = gwas_stats.where(F.col("chr").isNotNull() & F.col("pos").isNotNull()).select(
        "study", "snp", autosome_number(F.col("chr")).alias("chromosome"), "pos", "p"
    ).where(F.col("chromosome").isNotNull())
    lookup = gwas_stats.where(F.col("chr").isNull() | F.col("pos").isNull()).select("study", "snp", "p")
    placed = placed_snps(snp_positions).select(
        F.col("snp").alias("_snp"), F.col("chromosome").alias("_chrom"), F.col("pos").alias("_pos")
    )
    found = lookup.join(placed, lookup["snp"] == placed["_snp"], "inner").select(
        "study", "snp", F.col("_chrom").alias("chromosome"), F.col("_pos").alias("pos"), "p"
    )
    return own.unionByName(found)


def validate_uploads(gwas_stats: DataFrame) -> DataFrame:
    """Every upload row with its layout ('positioned' or 'rsid') and the first
    failed check: null_p, bad_p, no_position, bad_chromosome or no_snp."""
    p = F.col("p")
    form = F.when(F.col("chr").isNotNull(), F.lit("positioned")).otherwise(F.lit("rsid"))
    reason = (
        F.when(p.isNull(), F.lit("null_p"))
        .when(F.isnan(p) | (p < 0) | (p > 1), F.lit("bad_p"))
        .when((form == "positioned") & F.col("pos").isNull(), F.lit("no_position"))
        .when((form == "positioned") & autosome_number(F.col("chr")).isNull(), F.lit("bad_chromosome"))
        .when((form == "rsid") & F.col("snp").isNull(), F.lit("no_snp"))
    )
    return gwas_stats.select(
        "study", "snp", "chr", "pos", "p", form.alias("form"), reason.isNull().alias("valid"), reason.alias("reason")
    )


def regions_renamed(search_regions: DataFrame) -> DataFrame:
    return search_regions.select(
        "region", F.col("chromosome").alias("r_chromosome"), F.col("start_pos").alias("r_start"),
        F.col("end_pos").alias("r_end"),
    )


def gwas_in_regions(located: DataFrame, search_regions: DataFrame) -> DataFrame:
    """Located rows with a p-value inside each search region (ends inclusive)."""
    rows = located.where(F.col("p").isNotNull())
    return point_in_interval_join(
        rows, regions_renamed(search_regions), "chromosome", "pos", "r_chromosome", "r_start", "r_end"
    )


def region_lead_snps(located: DataFrame, search_regions: DataFrame) -> DataFrame:
    """Lead SNP per (study, region): smallest p, then lowest position, then
    smallest non-null snp; with the region's row count."""
    rows = gwas_in_regions(located, search_regions)
    best = F.min(F.struct("p", "pos", F.col("snp").isNull().alias("_no_snp"), "snp"))
    agg = rows.groupBy("study", "region").agg(best.alias("_lead"), F.count(F.lit(1)).alias("n_snps"))
    return agg.select(
        "study", "region",
        F.col("_lead.snp").alias("lead_snp"), F.col("_lead.pos").alias("lead_pos"),
        F.col("_lead.p").alias("lead_p"), "n_snps",
    )


def gwas_track(located: DataFrame, search_regions: DataFrame) -> DataFrame:
    """GWAS plot points per (study, region): megabase position, score and the
    extent of the points."""
    rows = gwas_in_regions(located, search_regions)
    extent = rows.groupBy("study", "region").agg(F.min("pos").alias("extent_start"), F.max("pos").alias("extent_end"))
    return rows.join(extent, ["study", "region"], "inner").select(
        "study", "region", "snp", "pos", "p",
        position_mb(F.col("pos")).alias("position_mb"),
        association_score(F.col("p"), GWAS_EPS).alias("score"),
        "extent_start", "extent_end",
    )


def peak_windows(located: DataFrame, search_regions: DataFrame, flank: int = PEAK_FLANK) -> DataFrame:
    """Per (study, region): the lead position (smallest p, lowest position on
    ties) and the window spanned by the SNPs strictly within ``flank`` of it."""
    rows = gwas_in_regions(located, search_regions)
    lead = rows.groupBy("study", "region").agg(F.min(F.struct("p", "pos"))["pos"].alias("lead_pos"))
    near = rows.join(lead, ["study", "region"], "inner").where(
        (F.col("pos") > F.col("lead_pos") - F.lit(flank)) & (F.col("pos") < F.col("lead_pos") + F.lit(flank))
    )
    return near.groupBy("study", "region", "chromosome", "lead_pos").agg(
        F.min("pos").alias("window_start"), F.max("pos").alias("window_end")
    )
