"""Statistics over all tested associations: significant genes, likely causal variants,
effects combined over tissues, and effects shared between them.

The association fact holds small p-values only.  These plans need every variant that was
tested, so they read the delivered rows, by the same file rules as the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qtlforge.functions import gene_key, variant_columns
from qtlforge.functions.probability import normal_p
from qtlforge.plans.qtl_load import qtl_deliveries
from qtlforge.plans.warehouse import Warehouse

GROUP = ["source_name", "tissue_id", "ensembl_id"]
DISCOVERY_RATE = 0.05
FINE_MAP_MAX_P = 5e-8
CREDIBLE = 0.95
# Variance of true effects that the Bayes factors assume.
PRIOR_VARIANCE = 0.0225
REPLICATED_P, NULL_P = 0.05, 0.5


def tested_associations(wh: Warehouse) -> DataFrame:
    """Every valid association of each (source, tissue)'s latest delivery, whatever its p-value.

    Columns: source_name, tissue_id, ensembl_id (without version), snp_id, chromosome,
    build_37_pos, beta, tstat, pvalue (0 to 1).  Genes need no annotation."""
    files = wh.table("qtl_file_inventory").where("is_latest").select("file_path", "delivered_at", "source_name", "tissue_id")
    variant = variant_columns(F.col("snp_id"))
    rows = qtl_deliveries(wh.inputs.qtl_raw).where(F.col("pvalue").between(0, 1) & variant["valid"])
    return rows.join(files, ["file_path", "delivered_at"]).select(
        "source_name", "tissue_id", gene_key(F.col("ensembl_id")).alias("ensembl_id"), "snp_id",
        variant["chromosome"].alias("chromosome"), variant["build_37_pos"].alias("build_37_pos"), "beta", "tstat", "pvalue",
    )


def adjusted_pvalues(rows: DataFrame, family: list[str], p: str, name: str = "qvalue") -> DataFrame:
    """Add the Benjamini-Hochberg adjusted value of ``p`` over all rows of a family.

    Equal p-values share their rank.  A family has a row for each gene, so its size is bounded."""
    up, every = Window.partitionBy(*family).orderBy(p), Window.partitionBy(*family)
    ranked = rows.withColumns({"_rank": F.count(F.lit(1)).over(up), "_all": F.count(F.lit(1)).over(every)})
    down = Window.partitionBy(*family).orderBy(F.desc(p))
    return ranked.withColumn(name, F.min(F.col(p) * F.col("_all") / F.col("_rank")).over(down)).drop("_rank", "_all")


def discover_egenes(wh: Warehouse) -> DataFrame:
    """Genes with a significant eQTL per source and tissue, at a false discovery rate of 5%.

    A gene's smallest p-value is multiplied by the number of its variants, and then
    adjusted over all genes of the source and tissue."""
    variants = tested_associations(wh).groupBy(*GROUP, "snp_id").agg(F.min("pvalue").alias("pvalue"))
    top = F.min(F.struct("pvalue", "snp_id"))
    genes = variants.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_variants"), top["snp_id"].alias("top_snp_id"), top["pvalue"].alias("min_pvalue"))
    genes = genes.withColumn("gene_pvalue", F.least(F.lit(1.0), F.col("n_variants") * F.col("min_pvalue")))
    found = adjusted_pvalues(genes, ["source_name", "tissue_id"], "gene_pvalue")
    return found.select(*GROUP, "n_variants", "top_snp_id", "min_pvalue", "gene_pvalue", "qvalue", (F.col("qvalue") <= DISCOVERY_RATE).alias("is_egene"))


def effects(wh: Warehouse) -> DataFrame:
    """One row per source, tissue, gene and variant with a usable effect.

    Of repeated rows the one with the largest abs(tstat) stays, then the largest beta, then the
    smallest p-value."""
    usable = [(F.abs(c) < float("inf")) & (F.col(c) != 0) for c in ("beta", "tstat")]
    rows = tested_associations(wh).where(usable[0] & usable[1])
    strongest = F.max(F.struct(F.abs("tstat"), F.col("beta"), -F.col("pvalue"), F.col("tstat"), "chromosome", "build_37_pos")).alias("_s")
    best = rows.groupBy(*GROUP, "snp_id").agg(strongest)
    return best.select(*GROUP, "snp_id", "_s.chromosome", "_s.build_37_pos", "_s.beta", "_s.tstat", (-F.col("_s.col3")).alias("pvalue"))


def log_bayes_factor(variance: Column, square: Column) -> Column:
    """Log of an association's approximate Bayes factor, from its effect's variance and squared t statistic."""
    shrink = PRIOR_VARIANCE / (PRIOR_VARIANCE + variance)
    return F.log(1 - shrink) / 2 + shrink * square / 2


def strong_effects(wh: Warehouse) -> DataFrame:
    """The ``effects`` of every source, tissue and gene with a p-value below 5e-8, with ``log_factor``."""
    rows = effects(wh)
    strong = rows.groupBy(*GROUP).agg(F.min("pvalue").alias("_least")).where(F.col("_least") < FINE_MAP_MAX_P).drop("_least")
    factor = log_bayes_factor(F.pow(F.col("beta") / F.col("tstat"), 2), F.pow("tstat", F.lit(2)))
    return rows.join(strong, GROUP, "left_semi").withColumn("log_factor", factor)


def fine_map_qtls(wh: Warehouse) -> DataFrame:
    """The 95% credible set of causal variants for every gene with a strong eQTL in a tissue.

    Factors are divided by the group's largest before they leave log space, so
    that the strongest associations don't overflow."""
    rows = strong_effects(wh)
    largest = rows.groupBy(*GROUP).agg(F.max("log_factor").alias("_top"))
    rows = rows.join(largest, GROUP).withColumn("_factor", F.exp(F.col("log_factor") - F.col("_top")))
    total = rows.groupBy(*GROUP).agg(F.sum("_factor").alias("_total"))
    rows = rows.join(total, GROUP).select(*GROUP, "snp_id", (F.col("_factor") / F.col("_total")).alias("posterior"))
    # A gene's variants lie within some megabases, so that their number is bounded.
    order = Window.partitionBy(*GROUP).orderBy(F.desc("posterior"), "snp_id")
    before = F.coalesce(F.sum("posterior").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ranked = rows.withColumns({"_before": before, "set_rank": F.row_number().over(order)})
    return ranked.where(F.col("_before") < CREDIBLE).drop("_before")


def meta_analyse_qtls(wh: Warehouse) -> DataFrame:
    """Each variant's effect on a gene over all tissues and sources, weighted by precision.

    Says also how much the effects differ: Cochran's Q and the share of it beyond chance."""
    rows = effects(wh).withColumn("_w", F.pow(F.col("tstat") / F.col("beta"), 2))
    pair = ["ensembl_id", "snp_id"]
    sums = rows.groupBy(*pair).agg(F.count(F.lit(1)).alias("n_slices"), F.sum("_w").alias("_sum"), F.sum(F.col("_w") * F.col("beta")).alias("_weighted"))
    sums = sums.where("n_slices > 1").withColumn("meta_beta", F.col("_weighted") / F.col("_sum"))
    # The distances are taken from the combined effect itself: a difference of sums of squares would lose digits.
    spread = rows.join(sums.select(*pair, "meta_beta"), pair).groupBy(*pair).agg(F.sum(F.col("_w") * F.pow(F.col("beta") - F.col("meta_beta"), 2)).alias("_q"))
    q = F.when(F.col("_q") < 1e-9, 0.0).otherwise(F.col("_q"))
    found = sums.join(spread, pair).withColumns({"meta_se": 1 / F.sqrt("_sum"), "cochran_q": q})
    beyond = F.when(F.col("cochran_q") == 0, 0.0).otherwise(F.greatest(F.lit(0.0), 1 - (F.col("n_slices") - 1) / F.col("cochran_q")))
    return found.select(*pair, "n_slices", "meta_beta", "meta_se", normal_p(F.col("meta_beta") / F.col("meta_se")).alias("meta_pvalue"), "cochran_q", beyond.alias("i_squared"))


def qtl_tissue_sharing(wh: Warehouse) -> DataFrame:
    """For every ordered pair of tissues, how many of one's eQTLs act in the other of the same source."""
    tops = discover_egenes(wh).where("is_egene").select(*GROUP, F.col("top_snp_id").alias("snp_id"))
    rows = effects(wh).select(*GROUP, "snp_id", "beta", "pvalue")
    own = tops.join(rows, [*GROUP, "snp_id"]).withColumnsRenamed({"beta": "_beta", "pvalue": "_p"})
    other = rows.withColumnRenamed("tissue_id", "other_tissue_id")
    pairs = own.join(other, ["source_name", "ensembl_id", "snp_id"]).where("tissue_id <> other_tissue_id")
    same = F.signum("beta") == F.signum("_beta")
    counts = pairs.groupBy("tissue_id", "other_tissue_id").agg(
        F.count(F.lit(1)).alias("n_tested"), F.count_if(same).alias("n_same_sign"),
        F.count_if(same & (F.col("pvalue") < REPLICATED_P)).alias("n_replicated"), F.count_if(F.col("pvalue") > NULL_P).alias("_null"),
    )
    # True effects have hardly any p-values above one half, and others have half of theirs there.
    return counts.withColumn("shared_fraction", F.greatest(F.lit(0.0), 1 - 2 * F.col("_null") / F.col("n_tested"))).drop("_null")
