"""The association load: file inventory, tissue resolution, filtering,
variant parsing, gene resolution, rejects and step profile.

One scan of the delivered rows feeds every step.  Per-file facts (tissue,
source, latest delivery) are resolved once on the small inventory table and
joined back to the rows, so no row-level theta join is ever planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qtlforge.functions import file_name, gene_key, source_name, tissue_key, tissue_stub, variant_columns
from qtlforge.functions.ids import TISSUE_KEY_LENGTH

# Association files are recognised by this text in their name.
QTL_FILE_MARK = "eQTLs.txt"
# Rows are loaded when p is strictly below this value.
LOAD_MAX_P = 0.1


def qtl_deliveries(qtl_raw: DataFrame) -> DataFrame:
    """Rows of association files only (names containing 'eQTLs.txt')."""
    return qtl_raw.where(file_name(F.col("file_path")).contains(QTL_FILE_MARK))


def stub_pieces(dim_tissue: DataFrame) -> DataFrame:
    """Every substring (up to the key length, empty included) of every tissue
    stub: a file key is contained in a stub exactly when it equals one of
    them, which turns the containment test into an equi-join."""
    stub = tissue_stub(F.col("smtsd"))
    n = F.length(stub)
    pieces = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n + F.lit(1)),
            lambda i: F.transform(
                F.sequence(F.lit(0), F.least(F.lit(TISSUE_KEY_LENGTH), n - i + F.lit(1))),
                lambda k: F.substr(stub, i, k),
            ),
        )
    )
    return dim_tissue.select("tissue_id", F.explode(F.array_distinct(pieces)).alias("_piece"))


def file_tissues(files: DataFrame, dim_tissue: DataFrame) -> DataFrame:
    """Per distinct ``file_path``: its tissue key, the number of tissues whose
    stub contains the key, and the tissue when exactly one does."""
    files = files.withColumn("tissue_key", tissue_key(F.col("file_path")))
    pieces = stub_pieces(dim_tissue)
    return (
        files.join(pieces, files["tissue_key"] == pieces["_piece"], "left")
        .groupBy("file_path", "tissue_key")
        .agg(F.count_distinct("tissue_id").cast("int").alias("n_matches"), F.min("tissue_id").alias("_tid"))
        .select(
            "file_path", "tissue_key", "n_matches",
            F.when(F.col("n_matches") == 1, F.col("_tid")).cast("tinyint").alias("tissue_id"),
        )
    )


def qtl_file_inventory(qtl_raw: DataFrame, dim_tissue: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """One row per delivery (file_path, delivered_at): row count, tissue key,
    number of matching tissues, the tissue when exactly one matches, the
    source, and whether it is the latest delivery of its (source, tissue).

    ``overrides`` (file_path, tissue_id; one row per file) gives a tissue to files whose
    names match none or several; it never changes a file that matches one."""
    deliveries = (
        qtl_deliveries(qtl_raw).groupBy("file_path", "delivered_at").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    matched = file_tissues(deliveries.select("file_path").distinct(), dim_tissue)
    if overrides is not None:
        given = overrides.select("file_path", F.col("tissue_id").cast("tinyint").alias("_given"))
        matched = matched.join(given, "file_path", "left").withColumn("tissue_id", F.coalesce("tissue_id", "_given")).drop("_given")
    inv = deliveries.join(matched, "file_path", "inner").withColumn("source_name", source_name(F.col("file_path")))
    slice_ = Window.partitionBy("source_name", "tissue_id")
    latest = F.max("delivered_at").over(slice_)
    return inv.select(
        "file_path", "delivered_at", "n_rows", "tissue_key", "n_matches", "tissue_id",
        F.when(F.col("tissue_id").isNotNull(), F.col("delivered_at") == latest).alias("is_latest"),
        "source_name",
    )


def with_source_ids(inventory: DataFrame, dim_data_source: DataFrame) -> DataFrame:
    """The inventory with each file's ``source_id``, null for a cohort that the dimension does not hold."""
    return inventory.join(dim_data_source.select("source_id", "source_name"), "source_name", "left")


def considered_rows(qtl_raw: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rows the load looks at: latest deliveries of resolved files, and all
    rows of files that resolve to no single tissue, with their file facts."""
    wanted = [c for c in ("file_path", "delivered_at", "n_matches", "tissue_id", "source_id") if c in inventory.columns]
    inv = inventory.where(F.col("is_latest") | F.col("tissue_id").isNull()).select(*wanted)
    return qtl_deliveries(qtl_raw).join(inv, ["file_path", "delivered_at"], "inner")


def _with_variant(rows: DataFrame) -> DataFrame:
    parsed = variant_columns(F.col("snp_id"))
    return rows.select("*", *[c.alias(f"v_{k}") for k, c in parsed.items()])


def parsed_rows(qtl_raw: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every row with p < 0.1 of the considered files, its variant parsed once, with the
    ``reason`` why the load refuses it: no_tissue, ambiguous_tissue, no_source (a cohort that
    the source dimension does not hold; only if the inventory has source ids) or
    bad_variant.  Rows that are loaded have none.

    A row carries only what its destination needs: the parsed variant, or the id as delivered."""
    rows = _with_variant(considered_rows(qtl_raw, inventory).where(F.col("pvalue") < F.lit(LOAD_MAX_P)))
    if "source_id" not in rows.columns:
        rows = rows.withColumn("source_id", F.lit(0).cast("tinyint"))
    reason = (
        F.when(F.col("tissue_id").isNull(), F.when(F.col("n_matches") == 0, F.lit("no_tissue")).otherwise(F.lit("ambiguous_tissue")))
        .when(F.col("source_id").isNull(), F.lit("no_source"))
        .when(~F.col("v_valid"), F.lit("bad_variant"))
    )
    return rows.withColumn("reason", reason).select(
        "tissue_id",
        F.col("v_chromosome").alias("chromosome"),
        F.col("v_build_37_pos").alias("build_37_pos"),
        F.col("v_A1").alias("A1"),
        F.col("v_A2").alias("A2"),
        "beta", "tstat", "pvalue", "source_id", "ensembl_id",
        *(F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in ("file_path", "delivered_at", "snp_id")),
        "reason",
    )


def fact_rows(parsed: DataFrame, dim_gene: DataFrame) -> DataFrame:
    """fact_qtl rows: those that nothing speaks against, one per dim_gene row with the
    same unversioned id."""
    genes = dim_gene.select("gene_id", F.col("ensembl_id").alias("_gene_key"))
    rows = parsed.where(F.col("reason").isNull())
    joined = rows.join(genes, gene_key(rows["ensembl_id"]) == genes["_gene_key"], "inner")
    return joined.select("gene_id", "tissue_id", "chromosome", "build_37_pos", "A1", "A2", "beta", "tstat", "pvalue", "source_id")


def refused_rows(parsed: DataFrame) -> DataFrame:
    """The rows that the load refuses, as delivered, with the reason."""
    refused = parsed.where(F.col("reason").isNotNull())
    return refused.select("file_path", "delivered_at", "ensembl_id", "snp_id", "pvalue", "reason")


def load_qtl(qtl_raw: DataFrame, inventory: DataFrame, dim_gene: DataFrame) -> DataFrame:
    """fact_qtl rows of the latest deliveries of resolved files."""
    return fact_rows(parsed_rows(qtl_raw, inventory), dim_gene)


def qtl_load_rejects(qtl_raw: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rows of the considered files that the load refuses, with the reason."""
    return refused_rows(parsed_rows(qtl_raw, inventory))


LOAD_STEPS = ["raw", "latest_delivery", "p_below_0_1", "tissue_resolved", "variant_parsed", "fact"]


def _step_flags(qtl_raw: DataFrame, inventory: DataFrame) -> DataFrame:
    inv = inventory.select("file_path", "delivered_at", "tissue_id", "is_latest")
    rows = qtl_raw.join(inv, ["file_path", "delivered_at"], "left")
    latest = F.coalesce(F.col("is_latest") | F.col("tissue_id").isNull(), F.lit(False)) & F.col(
        "file_path"
    ).isNotNull()
    latest = latest & file_name(F.col("file_path")).contains(QTL_FILE_MARK)
    p_ok = latest & F.coalesce(F.col("pvalue") < F.lit(LOAD_MAX_P), F.lit(False))
    resolved = p_ok & F.col("tissue_id").isNotNull()
    parsed = resolved & variant_columns(F.col("snp_id"))["valid"]
    return rows.select(
        gene_key(F.col("ensembl_id")).alias("_key"),
        latest.alias("latest_delivery"),
        p_ok.alias("p_below_0_1"),
        resolved.alias("tissue_resolved"),
        parsed.alias("variant_parsed"),
    )


def load_profile(qtl_raw: DataFrame, inventory: DataFrame, fact: DataFrame, dim_gene: DataFrame,
                 approx_rsd: float | None = None) -> DataFrame:
    """Rows and distinct gene keys after each load step, from one pass over
    the raw rows plus the written fact.

    Rows are counted per gene key and step first, so a key counts for a step
    when it has a row there.  With ``approx_rsd`` the distinct counts are
    HyperLogLog estimates (capped at the row count) instead of exact counts.
    """
    flags = _step_flags(qtl_raw, inventory).withColumn("raw", F.lit(True))
    in_fact = fact.join(dim_gene.select("gene_id", F.col("ensembl_id").alias("_key")), "gene_id", "inner")
    in_fact = in_fact.select("_key", F.lit(True).alias("fact"))

    def counted(rows: DataFrame, names: list[str]) -> DataFrame:
        if approx_rsd is not None:
            sketch = [F.approx_count_distinct(F.when(F.col(s), F.col("_key")), approx_rsd).alias(f"genes_{s}") for s in names]
            return rows.agg(*(F.count_if(F.col(s)).alias(f"rows_{s}") for s in names), *sketch)
        keys = rows.groupBy("_key").agg(*(F.count_if(F.col(s)).alias(s) for s in names))
        genes = [F.count_if((F.col(s) > 0) & F.col("_key").isNotNull()).alias(f"genes_{s}") for s in names]
        return keys.agg(*(F.coalesce(F.sum(s), F.lit(0)).alias(f"rows_{s}") for s in names), *genes)

    wide = counted(flags, LOAD_STEPS[:-1])
    fact_genes = counted(in_fact, LOAD_STEPS[-1:])
    steps = F.array(
        *[
            F.struct(F.lit(s).alias("step"), F.col(f"rows_{s}").alias("rows"), F.col(f"genes_{s}").alias("genes"))
            for s in LOAD_STEPS[:-1]
        ]
    )
    out = wide.select(F.inline(steps)).unionByName(
        fact_genes.select(F.lit("fact").alias("step"), F.col("rows_fact").alias("rows"), F.col("genes_fact").alias("genes"))
    )
    genes = F.least(F.col("genes"), F.col("rows")) if approx_rsd is not None else F.col("genes")
    return out.select("step", F.col("rows").cast("bigint"), genes.cast("bigint").alias("distinct_genes"))
