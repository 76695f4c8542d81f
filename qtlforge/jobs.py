"""Named jobs: each takes a session and the folder of delivered tables and
returns its result as a DataFrame.

Loads and dimension builds write their tables into the session's warehouse
(under the shared checkpoint folder) and return them; queries read the
written tables.  Jobs that change tables (swaps, deletes, migrations) run on a
separate warehouse of their own, so the shared one never changes under a
reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qtlforge.plans import analysis, dimensions as dims, eqtls, loci, maintenance, profiles, qtl_load
from qtlforge.plans.reload import reload_failed_samples as _reload_failed_samples, reload_redelivered_tissues as _reload_redelivered_tissues
from qtlforge.plans.warehouse import Warehouse, warehouse_for


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return warehouse_for(spark, tables_dir)


def _scratch(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(spark, tables_dir)


# --- dimensions and loads ------------------------------------------------------

def init_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates the empty typed warehouse tables and writes the data-source dimension (one row per cohort)."""
    return maintenance.init_warehouse(_scratch(spark, tables_dir))


def build_dim_tissue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tissue dimension: repaired, deduplicated, non-blank (smts, smtsd) pairs numbered in binary order."""
    return _wh(spark, tables_dir).table("dim_tissue")


def build_dim_gene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gene dimension: autosomal annotation rows of the matrices' symbols
    (matched ignoring case), numbered by locus."""
    return _wh(spark, tables_dir).table("dim_gene")


def list_tissues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tissue dimension in key order, as a browser caches it."""
    return _wh(spark, tables_dir).table("dim_tissue").orderBy("tissue_id")


def rekey_dim_gene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autosomal annotation rows of the legacy fact's Ensembl ids, with one shared integer key per id."""
    return _wh(spark, tables_dir).table("dim_gene_rekeyed")


def load_qtl_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_qtl: p < 0.1 rows of each (source, tissue)'s latest delivery with a valid variant and a known gene."""
    return _wh(spark, tables_dir).table("fact_qtl")


def qtl_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association rows the load refuses (no tissue, ambiguous tissue, bad variant), so none is lost silently."""
    wh = _wh(spark, tables_dir)
    return qtl_load.qtl_load_rejects(wh.inputs.qtl_raw, wh.table("qtl_file_inventory"))


def qtl_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every association file delivery with its row count, tissue key, tissue match and whether it is the latest."""
    return _wh(spark, tables_dir).table("qtl_file_inventory").select(
        "file_path", "delivered_at", "n_rows", "tissue_key", "n_matches", "tissue_id", "is_latest"
    )


def load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct gene keys after each step of the association load."""
    wh = _wh(spark, tables_dir)
    return qtl_load.load_profile(wh.inputs.qtl_raw, wh.table("qtl_file_inventory"), wh.table("fact_qtl"), wh.table("dim_gene"))


# HyperLogLog relative standard error of the approximate profile: 5% is about
# three standard errors, so more than 99% of runs land within 5%; a tighter
# setting (0.01) makes every sketch four times larger and the job ~3x slower.
PROFILE_RSD = 0.02


def distinct_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per load step, exact, and distinct genes per step from HyperLogLog sketches."""
    wh = _wh(spark, tables_dir)
    prof = qtl_load.load_profile(
        wh.inputs.qtl_raw, wh.table("qtl_file_inventory"), wh.table("fact_qtl"), wh.table("dim_gene"),
        approx_rsd=PROFILE_RSD,
    )
    return prof.select("step", "rows", F.col("distinct_genes").alias("approx_distinct_genes"))


def load_expression_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_expr: one row per matched gene line and resolved sample holding a finite RPKM."""
    return _wh(spark, tables_dir).table("fact_expr")


def reload_failed_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_expr after a first pass without tissue fixes and a retry of only the failed samples with them."""
    return _reload_failed_samples(_scratch(spark, tables_dir))


def reload_redelivered_tissues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a reload of only the redelivered tissues changed in a loaded fact, per slice and chromosome."""
    return _reload_redelivered_tissues(_scratch(spark, tables_dir))


def reopen_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A warehouse filled by two sessions and read by a third, which knows only its path."""
    first = Warehouse(spark.newSession(), tables_dir)
    maintenance.init_warehouse(first)
    for name in ("dim_tissue", "dim_gene", "fact_expr"):
        first.build(name)
    Warehouse.open(spark.newSession(), first.root, tables_dir).build("fact_qtl")
    return maintenance.warehouse_contents(Warehouse.open(spark, first.root))


def sample_tissue_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matrix sample resolved to a tissue, or the reason it is not."""
    return _wh(spark, tables_dir).table("sample_tissue_map")


def repair_tissue_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's trimmed and repaired broad and detailed tissue labels."""
    return _wh(spark, tables_dir).sample_labels()


def unpivot_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long (gene, symbol, sample, rpkm) rows of every matrix line after its header."""
    from qtlforge.plans.expression import unpivot_expression as unpivot

    wh = _wh(spark, tables_dir)
    return unpivot(wh.gene_lines(), wh.table("matrix_samples"))


def distinct_tissue_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tissue label pairs of the sample sheets with their sample counts, before any repair."""
    return dims.distinct_tissue_pairs(_wh(spark, tables_dir).inputs.sample_attributes)


# --- maintenance -------------------------------------------------------------------

def drop_tissue_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops the tissues whose broad label is 'Cells'."""
    wh = _scratch(spark, tables_dir)
    ids = wh.table("dim_tissue").where(F.col("smts") == "Cells").select("tissue_id")
    return maintenance.drop_tissue_members(wh, ids)


def prune_fact_pvalues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletes legacy fact rows with p > 0.1 (equal and missing p stay) by writing the pruned table and swapping it in."""
    return maintenance.prune_fact_pvalues(_scratch(spark, tables_dir))


def migrate_legacy_qtl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy Ensembl-keyed fact re-keyed to integer gene ids (p < 0.1, chromosome from the gene); the old table stays as _old."""
    return maintenance.migrate_legacy_qtl(_scratch(spark, tables_dir))


def backfill_qtl_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The migrated fact of tissues 1 and 2 written one (tissue, chromosome bucket) slice per append."""
    return maintenance.backfill_qtl_slice(_scratch(spark, tables_dir))


def check_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts of the warehouse's key and NOT NULL rules (all zero for a correct build)."""
    return maintenance.check_integrity(_wh(spark, tables_dir))


def export_sample_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the sample sheet's tissue columns as a quoted CSV staging file and reads it back."""
    return maintenance.export_sample_staging(_scratch(spark, tables_dir))


def prefilter_qtl_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes a p < 0.1 copy of every delivery as a tab-separated file with a header and reads it back."""
    return maintenance.prefilter_qtl_files(_scratch(spark, tables_dir))


def read_gwas_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GWAS upload rows typed and validated; valid rows and the quarantine are written as tables."""
    return maintenance.read_gwas_uploads(_scratch(spark, tables_dir))


def parse_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct variant id parsed into chromosome, position and alleles, or the check it fails."""
    return maintenance.parse_variants(_wh(spark, tables_dir).inputs.qtl_raw)


def strip_gene_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every versioned Ensembl id of the association files and matrices with its unversioned key."""
    wh = _wh(spark, tables_dir)
    return dims.versioned_ids(wh.inputs.qtl_raw, wh.gene_lines())


def annotate_genes_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every annotation row of each matrix symbol; unmatched symbols stay visible with null columns."""
    wh = _wh(spark, tables_dir)
    return maintenance.annotate_genes_by_symbol(wh.gene_lines(), wh.inputs.gene_annotation)


def duplicate_gene_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotation rows whose Ensembl id or symbol occurs more than once."""
    return maintenance.duplicate_gene_mappings(_wh(spark, tables_dir).inputs.gene_annotation)


def top_repeated_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most repeated annotation symbols, a check for ambiguous symbol lookups."""
    return maintenance.top_repeated_symbols(_wh(spark, tables_dir).inputs.gene_annotation)


def matrix_symbol_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matrix gene lines and distinct gene keys per symbol."""
    return maintenance.matrix_symbol_counts(_wh(spark, tables_dir).gene_lines())


def unannotated_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matrix symbols the annotation does not know, to chase before loading."""
    wh = _wh(spark, tables_dir)
    return maintenance.unannotated_genes(wh.gene_lines(), wh.inputs.gene_annotation)


def primary_contig_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotation rows on primary contigs (1-22, X, Y, MT)."""
    return maintenance.primary_contig_genes(_wh(spark, tables_dir).inputs.gene_annotation)


def normalize_chromosome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chromosome label of the uploads and SNP positions in the 'chr16' and '16' forms."""
    from qtlforge.plans.gwas import chromosome_labels

    wh = _wh(spark, tables_dir)
    return chromosome_labels(wh.inputs.gwas_stats, wh.inputs.snp_positions)


def locate_gwas_snps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every GWAS row with a numeric chromosome and position, its own or its rsID's placements."""
    return _wh(spark, tables_dir).table("gwas_located")


# --- analysis ------------------------------------------------------------------------

def _analysis(name: str, plans=analysis):
    fn = getattr(plans, name)

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_wh(spark, tables_dir))

    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = fn.__doc__
    return job


gene_qtls = _analysis("gene_qtls")
gene_tissue_ranks = _analysis("gene_tissue_ranks")
gene_expression = _analysis("gene_expression")
genes_near_snp = _analysis("genes_near_snp")
variant_summary = _analysis("variant_summary")
snp_qtls = _analysis("snp_qtls")
region_qtls = _analysis("region_qtls")
locus_track_points = _analysis("locus_track_points")
locus_track_genes = _analysis("locus_track_genes")
qtl_arcs = _analysis("qtl_arcs")
qtl_arc_labels = _analysis("qtl_arc_labels")
qtl_arcs_in_window = _analysis("qtl_arcs_in_window")
preview_table = _analysis("preview_table")
qtls_near_gwas_snps = _analysis("qtls_near_gwas_snps")
expression_quantiles_approx = _analysis("expression_quantiles_approx")
expression_tissue_rollup = _analysis("expression_tissue_rollup")
expression_boxplot = _analysis("expression_boxplot")
qtl_significance = _analysis("qtl_significance")
gene_midpoints = _analysis("gene_midpoints")
peak_gene_counts = _analysis("peak_gene_counts")
peak_density_vs_null = _analysis("peak_density_vs_null")
gwas_track = _analysis("gwas_track")
gwas_qtl_overlay = _analysis("gwas_qtl_overlay")
region_lead_snps = _analysis("region_lead_snps")
region_extents = _analysis("region_extents")
genes_in_regions = _analysis("genes_in_regions")
score_density = _analysis("score_density")
discover_egenes = _analysis("discover_egenes", eqtls)
fine_map_qtls = _analysis("fine_map_qtls", eqtls)
meta_analyse_qtls = _analysis("meta_analyse_qtls", eqtls)
qtl_tissue_sharing = _analysis("qtl_tissue_sharing", eqtls)
gwas_loci = _analysis("gwas_loci", loci)
cross_trait_loci = _analysis("cross_trait_loci", loci)
locus_candidate_genes = _analysis("locus_candidate_genes", loci)
trait_tissue_enrichment = _analysis("trait_tissue_enrichment", loci)
gwas_expression_smr = _analysis("gwas_expression_smr", loci)
colocalise_gwas_qtls = _analysis("colocalise_gwas_qtls", loci)
prioritise_trait_genes = _analysis("prioritise_trait_genes", loci)
check_sample_tissues = _analysis("check_sample_tissues", profiles)
coexpressed_genes = _analysis("coexpressed_genes", profiles)
normalise_expression = _analysis("normalise_expression", profiles)
tissue_marker_genes = _analysis("tissue_marker_genes", profiles)


def browse_region(spark: SparkSession, tables_dir: str, chromosome: int = 7, start: int = 41_000_000, end: int = 42_000_000) -> DataFrame:
    """The genes linked to the variants of a stretch of a chromosome, strongest first."""
    return analysis.browse_region(_wh(spark, tables_dir), chromosome, start, end)


# --- streaming -------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh output root and checkpoint folder for one run of a stream."""
    import uuid

    from qtlforge.session import shared_dir

    base = f"{shared_dir(spark)}/qtlforge-streams/{name}-{uuid.uuid4().hex}"
    return f"{base}/out", f"{base}/checkpoint"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def gwas_upload_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the GWAS uploads through the running lead-SNP state."""
    from qtlforge.sources.tables import table_path
    from qtlforge.streaming.gwas_leads import current_leads, start_gwas_lead_stream

    wh = _wh(spark, tables_dir)
    out, checkpoint = _stream_dirs(spark, "gwas_upload_leads")
    _run(start_gwas_lead_stream(
        spark, table_path(tables_dir, "gwas_stats"), wh.inputs.snp_positions, wh.inputs.search_regions, out, checkpoint
    ))
    return current_leads(spark, out)


def incremental_qtl_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the association deliveries into a slice-replacing fact_qtl."""
    from qtlforge.sources.tables import table_path
    from qtlforge.streaming.qtl_stream import current_fact_qtl, start_qtl_stream

    wh = _wh(spark, tables_dir)
    out, checkpoint = _stream_dirs(spark, "incremental_qtl_load")
    _run(start_qtl_stream(
        spark, table_path(tables_dir, "qtl_raw"), wh.table("dim_tissue"), wh.table("dim_gene"),
        wh.table("dim_data_source"), out, checkpoint,
    ))
    return current_fact_qtl(spark, out)


def incremental_expression_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the matrix lines into an append-only fact_expr."""
    from qtlforge.sources.tables import table_path
    from qtlforge.streaming.expression_stream import current_fact_expr, start_expression_stream

    wh = _wh(spark, tables_dir)
    out, checkpoint = _stream_dirs(spark, "incremental_expression_load")
    _run(start_expression_stream(
        spark, table_path(tables_dir, "gct_lines"), wh.sample_labels(), wh.table("dim_tissue"), wh.table("dim_gene"),
        wh.table("dim_data_source"), out, checkpoint,
    ))
    return current_fact_expr(spark, out)


qtl_tissue_coverage = _analysis("qtl_tissue_coverage")
qtl_gene_offsets = _analysis("qtl_gene_offsets")
expression_specificity = _analysis("expression_specificity")
