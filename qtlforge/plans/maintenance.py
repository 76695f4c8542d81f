"""Warehouse maintenance and data-quality jobs: initialisation, table swaps,
migration of the legacy fact, audits and annotation checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtlforge import schemas
from qtlforge.functions import AUTOSOMES, variant_columns
from qtlforge.plans import dimensions as dims
from qtlforge.plans.warehouse import Warehouse
from qtlforge.sources import delimited
from qtlforge.sources.tables import table_path

# The legacy fact is pruned of rows with p above this value.
PRUNE_MAX_P = 0.1
MIGRATE_MAX_P = 0.1
# The legacy backfill covered these tissues, in slices of chromosome modulo 10.
BACKFILL_TISSUES = (1, 2)
BACKFILL_BUCKETS = 10
TOP_SYMBOLS = 50


def init_warehouse(wh: Warehouse) -> DataFrame:
    """Create the empty typed star-schema tables and write the data-source
    dimension seeded with every cohort of the delivered files."""
    spark = wh.spark
    for name in ("dim_gene", "dim_tissue", "fact_qtl", "fact_expr"):
        wh.publish(name, spark.createDataFrame([], schemas.WAREHOUSE[name]))
    sources = dims.build_dim_data_source(wh.inputs.qtl_raw, wh.inputs.gct_lines)
    return wh.publish("dim_data_source", sources)


def extend_dim_gene(wh: Warehouse, gene_annotation: DataFrame) -> DataFrame:
    """Add a newer annotation's genes to the gene dimension; ids that facts use stay as they are.

    Returns the dimension with ``is_new``, true for the rows just added."""
    top = wh.table("dim_gene").agg(F.max("gene_id")).first()[0] or 0
    grown = wh.publish("dim_gene", dims.extended_dim_gene(wh.table("dim_gene"), wh.gene_lines(), gene_annotation), keep_old=True)
    return grown.withColumn("is_new", F.col("gene_id") > top)


def warehouse_contents(wh: Warehouse) -> DataFrame:
    """Rows and distinct genes of every star-schema table; of the facts, per source and tissue."""
    source, tissue = (F.lit(None).cast("tinyint").alias(c) for c in ("source_id", "tissue_id"))
    genes, no_genes = F.count_distinct("gene_id").alias("gene_count"), F.lit(None).cast("bigint").alias("gene_count")
    rows = F.count(F.lit(1)).alias("row_count")
    parts = [wh.table("dim_gene").agg(rows, genes).select(source, tissue, "row_count", "gene_count")]
    parts += [wh.table(name).agg(rows).select(source, tissue, "row_count", no_genes) for name in ("dim_tissue", "dim_data_source")]
    parts += [wh.table(name).groupBy("source_id", "tissue_id").agg(rows, genes) for name in ("fact_qtl", "fact_expr")]
    names = ["dim_gene", "dim_tissue", "dim_data_source", "fact_qtl", "fact_expr"]
    named = [part.select(F.lit(name).alias("table_name"), "*") for name, part in zip(names, parts)]
    return reduce(DataFrame.unionByName, named)


def drop_tissue_members(wh: Warehouse, tissue_ids: DataFrame) -> DataFrame:
    """Delete dimension rows by key and swap in the new table; other rows keep
    their ids and labels."""
    current = wh.table("dim_tissue")
    kept = current.join(tissue_ids.select("tissue_id").distinct(), "tissue_id", "left_anti")
    return wh.publish("dim_tissue", kept, keep_old=True)


def parse_variants(qtl_raw: DataFrame) -> DataFrame:
    ids = qtl_raw.select("snp_id").distinct()
    parsed = variant_columns(F.col("snp_id"))
    return ids.select("snp_id", *[c.alias(k) for k, c in parsed.items()])


def annotate_genes_by_symbol(gene_lines: DataFrame, gene_annotation: DataFrame) -> DataFrame:
    """Every annotation row of each matrix symbol (case ignored), unmatched
    symbols kept with NULL annotation."""
    symbols = gene_lines.select(F.col("description").alias("gene_symbol")).distinct()
    ann = gene_annotation.where(F.col("hgnc_symbol") != "").select(
        "ensembl_gene_id", "hgnc_symbol", "chromosome_name", "start_position", "end_position", "gene_biotype"
    )
    return symbols.join(ann, F.upper(symbols["gene_symbol"]) == F.upper(ann["hgnc_symbol"]), "left")


def duplicate_gene_mappings(gene_annotation: DataFrame) -> DataFrame:
    """Annotation rows whose Ensembl id, or whose non-empty symbol, is shared
    by several rows, with the number of rows sharing it."""
    cols = ["ensembl_gene_id", "hgnc_symbol", "chromosome_name", "start_position", "end_position", "gene_biotype"]

    def shared(key: str, kind: str, rows: DataFrame) -> DataFrame:
        counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)
        return rows.join(counts, key, "inner").select(F.lit(kind).alias("key_kind"), "n_rows", *cols)

    by_id = shared("ensembl_gene_id", "ensembl_id", gene_annotation)
    by_symbol = shared("hgnc_symbol", "symbol", gene_annotation.where(F.col("hgnc_symbol") != ""))
    return by_id.unionByName(by_symbol)


def top_repeated_symbols(gene_annotation: DataFrame, k: int = TOP_SYMBOLS) -> DataFrame:
    """The k most repeated non-empty symbols (ties by symbol); a top-k."""
    counts = gene_annotation.where(F.col("hgnc_symbol") != "").groupBy("hgnc_symbol").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    order = [F.col("n_rows").desc(), F.col("hgnc_symbol").asc()]
    top = counts.orderBy(*order).limit(k)
    from pyspark.sql import Window

    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "hgnc_symbol", "n_rows")


def matrix_symbol_counts(gene_lines: DataFrame) -> DataFrame:
    from qtlforge.functions import gene_key

    return gene_lines.groupBy(F.col("description").alias("gene_symbol")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct(gene_key(F.col("name"))).alias("n_ids")
    )


def unannotated_genes(gene_lines: DataFrame, gene_annotation: DataFrame) -> DataFrame:
    counts = gene_lines.groupBy(F.col("description").alias("gene_symbol")).agg(F.count(F.lit(1)).alias("n_lines"))
    known = gene_annotation.where(F.col("hgnc_symbol") != "").select(F.upper("hgnc_symbol").alias("_sym")).distinct()
    return counts.join(known, F.upper(counts["gene_symbol"]) == known["_sym"], "left_anti")


def primary_contig_genes(gene_annotation: DataFrame) -> DataFrame:
    """Genes on names shorter than three characters: 1-22, X, Y, MT."""
    return gene_annotation.where(F.length("chromosome_name") < 3)


def migrated_fact(qtl_legacy: DataFrame, rekeyed: DataFrame) -> DataFrame:
    """Legacy rows with p < 0.1 re-keyed to integer gene ids, with the gene's
    chromosome; unknown ids drop out, duplicates stay."""
    keys = rekeyed.select(F.col("ensembl_id").alias("_id"), "gene_id", "chromosome").distinct()
    rows = qtl_legacy.where(F.col("pvalue") < F.lit(MIGRATE_MAX_P))
    return rows.join(keys, rows["ensembl_id"] == keys["_id"], "inner").select(
        "gene_id",
        F.col("tissue").cast("tinyint").alias("tissue_id"),
        "chromosome",
        "build_37_pos",
        "beta",
        "tstat",
        "pvalue",
        "source_name",
    )


def migrate_legacy_qtl(wh: Warehouse) -> DataFrame:
    """Set the legacy fact aside as ``fact_qtl_legacy_old`` and write the
    migrated fact in its place."""
    wh.adopt("fact_qtl_legacy", wh.inputs.qtl_legacy, table_path(wh.tables_dir, "qtl_legacy"))
    rekeyed = wh.table("dim_gene_rekeyed")
    return wh.publish("fact_qtl_legacy", migrated_fact(wh.inputs.qtl_legacy, rekeyed), keep_old=True)


def backfill_qtl_slice(wh: Warehouse) -> DataFrame:
    """Write the migrated fact of tissues 1 and 2 one (tissue, chromosome
    bucket) slice at a time, each slice its own append."""
    migrated = migrated_fact(wh.inputs.qtl_legacy, wh.table("dim_gene_rekeyed"))
    sliced = migrated.where(F.col("tissue_id").isin(*BACKFILL_TISSUES)).withColumn(
        "bucket", F.pmod(F.col("chromosome").cast("int"), F.lit(BACKFILL_BUCKETS))
    ).select("tissue_id", "bucket", *[c for c in migrated.columns if c != "tissue_id"])
    # Migrate once, into folders per (tissue, bucket): each slice write then
    # reads only its own folder instead of re-running the migration.
    staged = wh.publish("fact_qtl_backfill_source", sliced, partition_by=("tissue_id", "bucket"))
    empty = wh.spark.createDataFrame([], sliced.schema)
    wh.publish("fact_qtl_backfill", empty)
    # The slice list is fixed (tissues x buckets), not taken from the data.
    for tissue in BACKFILL_TISSUES:
        for bucket in range(BACKFILL_BUCKETS):
            part = staged.where((F.col("tissue_id") == tissue) & (F.col("bucket") == bucket))
            wh.append("fact_qtl_backfill", part)
    return wh.table("fact_qtl_backfill")


def prune_fact_pvalues(wh: Warehouse) -> DataFrame:
    """Delete legacy rows with p > 0.1 (equal and NULL p stay) by writing the
    pruned table and swapping it in; the old table stays as ``_old``."""
    legacy = wh.adopt("qtl_legacy", wh.inputs.qtl_legacy, table_path(wh.tables_dir, "qtl_legacy"))
    pruned = legacy.where((F.col("pvalue") <= F.lit(PRUNE_MAX_P)) | F.col("pvalue").isNull())
    return wh.publish("qtl_legacy", pruned, keep_old=True)


def check_integrity(wh: Warehouse) -> DataFrame:
    """Violation count per declared key and NOT NULL rule of the warehouse."""
    gene, tissue, source = wh.table("dim_gene"), wh.table("dim_tissue"), wh.table("dim_data_source")
    fq, fe = wh.table("fact_qtl"), wh.table("fact_expr")

    def dup_keys(df: DataFrame, key: str, rule: str) -> DataFrame:
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
        return counts.agg(F.coalesce(F.sum(F.when(F.col("_c") >= 2, F.col("_c"))), F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(rule).alias("rule"), "violations"
        )

    def missing(fact: DataFrame, dim: DataFrame, key: str, rule: str) -> DataFrame:
        lost = fact.select(key).join(dim.select(key).distinct(), key, "left_anti")
        return lost.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(rule).alias("rule"), "violations")

    def nulls(df: DataFrame, cols: list[str], rule: str) -> DataFrame:
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNull()
        return df.agg(F.count(F.when(cond, F.lit(1))).alias("violations")).select(F.lit(rule).alias("rule"), "violations")

    parts = [
        dup_keys(gene, "gene_id", "dim_gene_id_unique"),
        dup_keys(tissue, "tissue_id", "dim_tissue_id_unique"),
        nulls(gene, [c for c in gene.columns if c != "gene_biotype"], "dim_gene_not_null"),
        missing(fq, tissue, "tissue_id", "fact_qtl_tissue_fk"),
        missing(fq, source, "source_id", "fact_qtl_source_fk"),
        missing(fe, gene, "gene_id", "fact_expr_gene_fk"),
        missing(fe, tissue, "tissue_id", "fact_expr_tissue_fk"),
        missing(fe, source, "source_id", "fact_expr_source_fk"),
        nulls(fq, ["gene_id", "tissue_id", "chromosome", "build_37_pos", "source_id"], "fact_qtl_not_null"),
        nulls(fe, ["rpkm"], "fact_expr_rpkm_not_null"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", F.col("violations").cast("bigint"))


def export_sample_staging(wh: Warehouse) -> DataFrame:
    """Write the sample sheet's tissue columns as a quoted staging CSV and
    read it back."""
    rows = wh.inputs.sample_attributes.select(
        F.col("SAMPID").alias("sample_id"), F.col("SMTS").alias("smts"), F.col("SMTSD").alias("smtsd")
    )
    path = f"{wh.root}/staging/sample_meta_csv"
    delimited.export_csv(rows, path)
    return delimited.read_staging_csv(wh.spark, path, rows.schema)


def prefilter_qtl_files(wh: Warehouse, max_p: float = 0.1) -> DataFrame:
    """Write a p-filtered copy of every delivery (one file with a header line
    each, also where no row is kept) and read it back."""
    kept = wh.inputs.qtl_raw.where(F.col("pvalue") < F.lit(max_p))
    path = f"{wh.root}/staging/prefiltered_qtl"
    delimited.write_qtl_files(kept, path, wh.inputs.qtl_raw.select("file_path", "delivered_at").distinct())
    return delimited.read_qtl_folders(wh.spark, path)


def read_gwas_uploads(wh: Warehouse) -> DataFrame:
    """Validate the uploads; write valid rows and quarantine invalid ones."""
    from qtlforge.plans.gwas import validate_uploads

    checked = wh.publish("gwas_checked", validate_uploads(wh.inputs.gwas_stats))
    wh.publish("gwas_valid", checked.where(F.col("valid")).drop("valid", "reason"))
    wh.publish("gwas_quarantine", checked.where(~F.col("valid")))
    return checked
