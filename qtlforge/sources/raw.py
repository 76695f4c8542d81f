"""Raw delivery files into the table layouts the jobs read.

A cohort delivers a folder per cohort with tab-separated association files
(``<Tissue>_Analysis_cis-eQTLs.txt``), one ``.gct`` expression matrix, a
tab-separated sample sheet and GWAS uploads.  These readers turn such folders
into the ``qtl_raw``, ``gct_lines``, ``sample_attributes`` and ``gwas_stats``
layouts; :func:`stage_delivery` writes all of them as Parquet tables.

File paths are kept relative to the scanned folder, with every folder in between, so
files of the same name in two cohorts stay apart.  A file that lies in the scanned
folder itself has that folder as its cohort.  A file's delivery time is its
modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qtlforge import schemas
from qtlforge.operators.numbering import number_rows
from qtlforge.sources.delimited import QTL_TEXT

# Association files are the ones whose name contains this text.
QTL_FILE_GLOB = "*eQTLs.txt*"
MATRIX_GLOB = "*.gct*"


def _relative(spark: SparkSession, root: str) -> F.Column:
    """The path of each row's file below ``root``, at least ``<folder>/<file name>``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder = files.makeQualified(path).toUri().getRawPath().rstrip("/")
    full = F.regexp_replace("_metadata.file_path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    below = F.substring(full, len(folder) + 2, 1 << 30)
    name = folder.rpartition("/")[2]
    found = F.when(below.contains("/"), below).otherwise(F.concat(F.lit(f"{name}/"), below))
    # Spark gives paths as in a URI, with %20 for a space but with a plain +.
    return F.url_decode(F.replace(found, F.lit("+"), F.lit("%2B")))


def scan_qtl_directory(spark: SparkSession, root: str, header: bool = True) -> DataFrame:
    """Every association file under ``root`` (any depth) as ``qtl_raw`` rows.

    Files are read with the explicit five-column schema in one scan; each
    row carries its file's relative path and modification time.  Files
    without a header line are read with ``header=False``, so no data row is
    dropped."""
    rows = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", QTL_FILE_GLOB)
        .csv(root, sep="\t", header=header, schema=QTL_TEXT, mode="PERMISSIVE")
    )
    return rows.select(
        _relative(spark, root).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        *QTL_TEXT.fieldNames(),
    )


def read_expression_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Every ``.gct`` matrix under ``root`` as ``gct_lines`` rows with line
    numbers from 1.

    A large matrix is split over many tasks.  Rows of one split keep their
    order, so (file, split start, row id) orders a file's lines, and the
    distributed row numbering turns that order into line numbers without
    sending a file to one task."""
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", MATRIX_GLOB)
        .text(root)
        .select(
            _relative(spark, root).alias("file_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        )
    )
    numbered = number_rows(lines, ["_block", "_row"], ["file_path"], name="line_no")
    return numbered.select("file_path", F.col("line_no").cast("bigint"), "line")


def read_sample_metadata(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated sample sheet with a header, in the ``sample_attributes``
    layout.  Columns are found by name (a sheet has many more); missing ones
    are NULL and values that do not fit their type become NULL."""
    raw = spark.read.csv(path, sep="\t", header=True, inferSchema=False)
    present = set(raw.columns)
    return raw.select(
        *[
            (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schemas.SAMPLE_ATTRIBUTES.fields
        ]
    )


def detect_separator(spark: SparkSession, path: str) -> str:
    """The separator of a delimited file, from its first line: tab, comma,
    semicolon or space, whichever splits it into the most fields."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return "\t"
    line = first[0][0]
    return max(["\t", ",", ";", " "], key=lambda sep: len(line.split(sep)))


def read_gwas(spark: SparkSession, path: str, study: str, sep: str | None = None) -> DataFrame:
    """One GWAS upload in the ``gwas_stats`` layout.

    Uploads name their columns ``CHR, POS, P`` (positioned, optionally with
    ``SNP``) or ``SNP, p`` (rsIDs only); names are matched ignoring case.
    Every value is read as text and cast with ``try_cast``, so a malformed
    field becomes NULL for validation instead of failing the read."""
    sep = sep or detect_separator(spark, path)
    raw = spark.read.csv(path, sep=sep, header=True, inferSchema=False)
    cols = {c.lower(): c for c in raw.columns}

    def pick(name: str, cast: str):
        return F.col(f"`{cols[name]}`").try_cast(cast) if name in cols else F.lit(None).cast(cast)

    return raw.select(
        F.lit(study).alias("study"),
        pick("snp", "string").alias("snp"),
        pick("chr", "string").alias("chr"),
        pick("pos", "int").alias("pos"),
        pick("p", "double").alias("p"),
    )


def stage_delivery(spark: SparkSession, root: str, out_dir: str, sample_sheet: str | None = None) -> None:
    """Write the association files and matrices under ``root`` (and the
    sample sheet, when given) as ``qtl_raw``, ``gct_lines`` and
    ``sample_attributes`` Parquet tables in ``out_dir``."""
    out = out_dir.rstrip("/")
    scan_qtl_directory(spark, root).write.mode("errorifexists").parquet(f"{out}/qtl_raw.parquet")
    read_expression_matrices(spark, root).write.mode("errorifexists").parquet(f"{out}/gct_lines.parquet")
    if sample_sheet:
        read_sample_metadata(spark, sample_sheet).write.mode("errorifexists").parquet(
            f"{out}/sample_attributes.parquet"
        )
