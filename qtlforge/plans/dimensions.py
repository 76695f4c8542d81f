"""Dimension builds: tissues, genes, data sources, and the matrices' layout.

Dimensions are small (tissues, genes, cohorts); they are written as tables so
that later joins see their real size and broadcast them, and so that their
ids never change once assigned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qtlforge.functions import AUTOSOMES, gene_key, source_name, trim_ws
from qtlforge.operators.numbering import dense_numbers, extend_ids, number_rows

TAB = "\t"
HEADER_FIRST_FIELD = "Name"


# --- samples and tissues -------------------------------------------------

def repaired_sample_labels(sample_attributes: DataFrame, tissue_fixes: DataFrame | None) -> DataFrame:
    """One row per distinct (sample_id, smts, smtsd) after repair.

    Labels are trimmed of surrounding white space (NULL becomes '').  When the
    trimmed detailed label equals a fix's ``smtsd_seen``, both labels are
    replaced by the fix.  ``tissue_fixes=None`` applies no fix.
    """
    labels = sample_attributes.select(
        F.col("SAMPID").alias("sample_id"),
        F.coalesce(trim_ws(F.col("SMTS")), F.lit("")).alias("_smts"),
        F.coalesce(trim_ws(F.col("SMTSD")), F.lit("")).alias("_smtsd"),
    )
    if tissue_fixes is None:
        repaired = labels.select("sample_id", F.col("_smts").alias("smts"), F.col("_smtsd").alias("smtsd"))
    else:
        fixes = tissue_fixes.select(
            F.col("smtsd_seen").alias("_seen"), F.col("smts").alias("_fix_smts"), F.col("smtsd").alias("_fix_smtsd")
        )
        repaired = labels.join(fixes, labels["_smtsd"] == fixes["_seen"], "left").select(
            "sample_id",
            F.when(F.col("_seen").isNotNull(), F.col("_fix_smts")).otherwise(F.col("_smts")).alias("smts"),
            F.when(F.col("_seen").isNotNull(), F.col("_fix_smtsd")).otherwise(F.col("_smtsd")).alias("smtsd"),
        )
    return repaired.distinct()


def build_dim_tissue(sample_attributes: DataFrame, tissue_fixes: DataFrame | None) -> DataFrame:
    """Distinct repaired (smts, smtsd) pairs without blank labels, numbered
    1, 2, ... in binary order of smts, then smtsd."""
    pairs = (
        repaired_sample_labels(sample_attributes, tissue_fixes)
        .where((F.col("smts") != "") & (F.col("smtsd") != ""))
        .select("smts", "smtsd")
        .distinct()
    )
    # tissue_id is a tinyint: the dimension holds at most 127 rows, so one
    # ordered window over the distinct pairs is bounded (an overflowing cast
    # fails the build rather than wrapping).
    numbered = pairs.withColumn("tissue_id", F.row_number().over(Window.orderBy("smts", "smtsd")))
    return numbered.select(F.col("tissue_id").cast("tinyint"), "smts", "smtsd")


def distinct_tissue_pairs(sample_attributes: DataFrame) -> DataFrame:
    """Raw (SMTS, SMTSD) pairs exactly as written, with their sample counts."""
    return sample_attributes.groupBy(F.col("SMTS").alias("smts"), F.col("SMTSD").alias("smtsd")).agg(
        F.count_distinct("SAMPID").alias("n_samples")
    )


# --- data sources ----------------------------------------------------------

def build_dim_data_source(qtl_raw: DataFrame, gct_lines: DataFrame) -> DataFrame:
    """One row per cohort found in the delivered files, numbered in binary order."""
    names = (
        qtl_raw.select(source_name(F.col("file_path")).alias("source_name"))
        .union(gct_lines.select(source_name(F.col("file_path")).alias("source_name")))
        .distinct()
    )
    # source_id is a tinyint: at most 127 sources, so one ordered window is bounded.
    numbered = names.withColumn("source_id", F.row_number().over(Window.orderBy("source_name")))
    return numbered.select(
        F.col("source_id").cast("tinyint"), "source_name", F.lit(None).cast("string").alias("source_description")
    )


# --- expression matrix layout -----------------------------------------------

def first_field(line) -> F.Column:
    return F.substring_index(line, TAB, 1)


def matrix_headers(gct_lines: DataFrame) -> DataFrame:
    """Per matrix file: the line number of its header (the first line whose
    first tab-separated field is 'Name')."""
    return (
        gct_lines.where(first_field(F.col("line")) == F.lit(HEADER_FIRST_FIELD))
        .groupBy("file_path")
        .agg(F.min("line_no").alias("header_line_no"))
        .select("file_path", source_name(F.col("file_path")).alias("source_name"), "header_line_no")
    )


def matrix_samples(gct_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Sample columns of every matrix: (file_path, source_name, sample_pos,
    sample_id), where ``sample_pos`` is the 0-based field index in each line."""
    h = headers.select("file_path", "source_name", F.col("header_line_no").alias("line_no"))
    return (
        gct_lines.join(h, ["file_path", "line_no"], "inner")
        .select("file_path", "source_name", F.posexplode(F.split(F.col("line"), TAB, -1)).alias("sample_pos", "sample_id"))
        .where(F.col("sample_pos") >= 2)
    )


def matrix_gene_lines(gct_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Gene lines (every line after its matrix's header) with the gene id
    (``name``, versioned) and symbol (``description``)."""
    h = headers.select("file_path", "source_name", "header_line_no")
    lines = gct_lines.join(h, "file_path", "inner").where(F.col("line_no") > F.col("header_line_no"))
    return lines.select(
        "file_path",
        "source_name",
        "line_no",
        "line",
        first_field(F.col("line")).alias("name"),
        F.split_part(F.col("line"), F.lit(TAB), F.lit(2)).alias("description"),
    )


# --- genes -----------------------------------------------------------------

def annotation_with_symbols(gene_annotation: DataFrame, symbols: DataFrame) -> DataFrame:
    """Annotation rows whose non-empty symbol equals one of ``symbols``
    (column ``description``), ignoring case."""
    wanted = symbols.select(F.upper("description").alias("_sym")).distinct()
    ann = gene_annotation.where(F.col("hgnc_symbol") != "")
    return ann.join(wanted, F.upper(ann["hgnc_symbol"]) == wanted["_sym"], "left_semi")


GENE_COLUMNS = ["ensembl_id", "gene_symbol", "chromosome", "start_pos", "end_pos", "gene_biotype"]


def _gene_order() -> list[F.Column]:
    nulls_last = [F.col(c).asc_nulls_last() for c in ("start_pos", "end_pos", "gene_biotype")]
    return [F.col("chromosome"), nulls_last[0], F.col("ensembl_id"), F.col("gene_symbol"), *nulls_last[1:]]


def annotated_genes(gene_lines: DataFrame, gene_annotation: DataFrame) -> DataFrame:
    """Annotation of the matrices' symbols, by symbol, on autosomes only; distinct rows."""
    ann = annotation_with_symbols(gene_annotation, gene_lines).where(F.col("chromosome_name").isin(*AUTOSOMES))
    return ann.select(
        F.col("ensembl_gene_id").alias("ensembl_id"),
        F.col("hgnc_symbol").alias("gene_symbol"),
        F.col("chromosome_name").cast("tinyint").alias("chromosome"),
        F.col("start_position").alias("start_pos"),
        F.col("end_position").alias("end_pos"),
        "gene_biotype",
    ).distinct()


def build_dim_gene(gene_lines: DataFrame, gene_annotation: DataFrame) -> DataFrame:
    """The annotated genes of the matrices, numbered by chromosome, start, id, symbol."""
    numbered = number_rows(annotated_genes(gene_lines, gene_annotation), order_by=_gene_order(), name="gene_id")
    return numbered.select(F.col("gene_id").cast("int"), *GENE_COLUMNS)


def extended_dim_gene(dim_gene: DataFrame, gene_lines: DataFrame, gene_annotation: DataFrame) -> DataFrame:
    """``dim_gene`` with the genes that a new annotation adds.

    Rows that it holds keep their ids, also if the annotation no longer has them; new
    ones are numbered on from the highest id, in the order of ``build_dim_gene``."""
    return extend_ids(dim_gene, annotated_genes(gene_lines, gene_annotation), GENE_COLUMNS, "gene_id", _gene_order())


def rekey_dim_gene(qtl_legacy: DataFrame, gene_annotation: DataFrame) -> DataFrame:
    """Annotation of the legacy fact's Ensembl ids, by id, on autosomes; every
    id gets one shared key, the dense rank of the id."""
    ids = qtl_legacy.select(F.col("ensembl_id").alias("_id")).distinct()
    ann = gene_annotation.where(F.col("chromosome_name").isin(*AUTOSOMES))
    ann = ann.join(ids, ann["ensembl_gene_id"] == ids["_id"], "left_semi")
    rows = ann.select(
        F.col("ensembl_gene_id").alias("ensembl_id"),
        F.col("hgnc_symbol").alias("gene_symbol"),
        F.col("chromosome_name").cast("tinyint").alias("chromosome"),
        F.col("start_position").alias("start_pos"),
        F.col("end_position").alias("end_pos"),
        "gene_biotype",
    )
    keyed = dense_numbers(rows, ["ensembl_id"], "gene_id")
    return keyed.select(
        F.col("gene_id").cast("int"), "ensembl_id", "gene_symbol", "chromosome", "start_pos", "end_pos", "gene_biotype"
    )


def versioned_ids(qtl_raw: DataFrame, gene_lines: DataFrame) -> DataFrame:
    """Every raw Ensembl id of the association files and matrices, with its key."""
    raw = qtl_raw.select(F.col("ensembl_id").alias("raw_id")).union(gene_lines.select(F.col("name").alias("raw_id")))
    return raw.distinct().select("raw_id", gene_key(F.col("raw_id")).alias("gene_key"))
