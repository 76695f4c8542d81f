"""The expression load: matrix unpivot, sample-to-tissue resolution, the
expression fact and the retry of failed samples.

A matrix line holds one gene and thousands of samples.  Lines are matched to
genes first, then split into an array and exploded with positions; the
position is joined to the (small) header table of sample columns.  No plan
ever has one column per sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtlforge.functions import gene_key
from qtlforge.plans.dimensions import TAB

STATUS_OK = "ok"
# Cells are decimal numbers; a cast alone would also read NaN, 1.5d or 0x1p3.
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number_of(cell: F.Column) -> F.Column:
    """The number in a matrix cell, null if there is none."""
    return F.when(cell.rlike(DECIMAL), cell.try_cast("double"))


def unpivot_expression(gene_lines: DataFrame, samples: DataFrame) -> DataFrame:
    """Long rows (file_path, ensembl_id, gene_symbol, sample_id, rpkm) of every
    gene line and sample column; rpkm is NULL when the cell is missing or not a number."""
    # A line with fewer cells than its header is filled up to the header's width.
    last = samples.groupBy("file_path").agg(F.max("sample_pos").alias("_last"))
    fields = gene_lines.withColumn("_fields", F.split(F.col("line"), TAB, -1)).join(last, "file_path")
    cells = fields.select(
        "file_path",
        F.col("name").alias("ensembl_id"),
        F.col("description").alias("gene_symbol"),
        F.posexplode(F.expr("transform(sequence(0, _last), i -> get(_fields, i))")).alias("_pos", "_value"),
    ).where(F.col("_pos") >= 2)
    cols = samples.select("file_path", F.col("sample_pos").alias("_pos"), "sample_id")
    return cells.join(cols, ["file_path", "_pos"], "inner").select(
        "file_path", "ensembl_id", "gene_symbol", "sample_id", number_of(F.col("_value")).alias("rpkm")
    )


def sample_tissue_map(samples: DataFrame, labels: DataFrame, dim_tissue: DataFrame) -> DataFrame:
    """Resolve every (source, sample) of the matrix headers to a tissue.

    ``labels`` are the repaired sheet rows (sample_id, smts, smtsd).  Status is
    'no_metadata' without a sheet row, 'ambiguous_metadata' with several
    distinct rows, 'no_tissue' when no tissue fits, else 'ok'.  A blank
    detailed label takes the lowest tissue id with the same broad label.
    """
    pairs = samples.select("source_name", "sample_id").distinct()
    meta = labels.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("_n_meta"), F.min("smts").alias("_smts"), F.min("smtsd").alias("_smtsd")
    )
    exact = dim_tissue.select(F.col("smts").alias("_e_smts"), F.col("smtsd").alias("_e_smtsd"), F.col("tissue_id").alias("_exact"))
    first = dim_tissue.groupBy(F.col("smts").alias("_f_smts")).agg(F.min("tissue_id").alias("_first"))
    j = (
        pairs.join(meta, "sample_id", "left")
        .join(exact, (F.col("_smts") == F.col("_e_smts")) & (F.col("_smtsd") == F.col("_e_smtsd")), "left")
        .join(first, F.col("_smts") == F.col("_f_smts"), "left")
    )
    candidate = F.when(F.col("_smtsd") == "", F.col("_first")).otherwise(F.col("_exact"))
    status = (
        F.when(F.col("_n_meta").isNull(), F.lit("no_metadata"))
        .when(F.col("_n_meta") > 1, F.lit("ambiguous_metadata"))
        .when(candidate.isNull(), F.lit("no_tissue"))
        .otherwise(F.lit(STATUS_OK))
    )
    return j.select(
        "source_name",
        "sample_id",
        F.when(status == STATUS_OK, candidate).cast("tinyint").alias("tissue_id"),
        status.alias("status"),
    )


def matched_gene_lines(gene_lines: DataFrame, dim_gene: DataFrame) -> DataFrame:
    """Gene lines with their dim_gene rows: unversioned id equal and symbol
    equal ignoring case; one row per match."""
    genes = dim_gene.select(
        "gene_id", F.col("ensembl_id").alias("_g_id"), F.upper(F.col("gene_symbol")).alias("_g_sym")
    )
    cond = (gene_key(gene_lines["name"]) == genes["_g_id"]) & (F.upper(gene_lines["description"]) == genes["_g_sym"])
    return gene_lines.join(genes, cond, "inner").select("file_path", "source_name", "gene_id", "line")


def expression_cells(matched: DataFrame, resolved_samples: DataFrame) -> DataFrame:
    """fact_expr rows for the given resolved sample columns.

    ``resolved_samples``: (file_path, sample_pos, sample_id, tissue_id,
    source_id).  Cells that are not finite numbers give no row.
    """
    cells = matched.select(
        "file_path", "gene_id", F.posexplode(F.split(F.col("line"), TAB, -1)).alias("sample_pos", "_value")
    ).where(F.col("sample_pos") >= 2)
    rpkm = number_of(F.col("_value"))
    finite = rpkm.isNotNull() & (F.abs(rpkm) != F.lit(float("inf")))
    return (
        cells.join(resolved_samples, ["file_path", "sample_pos"], "inner")
        .where(finite)
        .select(
            "gene_id",
            F.col("tissue_id").cast("tinyint"),
            F.col("source_id").cast("tinyint"),
            "sample_id",
            rpkm.alias("rpkm"),
        )
    )


def resolved_sample_columns(samples: DataFrame, sample_map: DataFrame, dim_data_source: DataFrame) -> DataFrame:
    """Sample columns whose sample resolved to a tissue, with source ids."""
    ok = sample_map.where(F.col("status") == STATUS_OK).select("source_name", "sample_id", "tissue_id")
    src = dim_data_source.select("source_name", "source_id")
    return (
        samples.join(ok, ["source_name", "sample_id"], "inner")
        .join(src, "source_name", "inner")
        .select("file_path", "sample_pos", "sample_id", "tissue_id", "source_id", "source_name")
    )
