"""Association loci of GWAS studies over the whole genome, and what the eQTLs say about them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qtlforge.functions.probability import chi_squared_quantile, hypergeometric_p, normal_p
from qtlforge.operators.ranges import point_in_interval_join
from qtlforge.plans.eqtls import GROUP, log_bayes_factor, strong_effects, tested_associations
from qtlforge.plans.warehouse import Warehouse

GENOME_WIDE_P = 5e-8
SUGGESTIVE_P = 1e-5
LOCUS_FLANK = 500_000
# Weights, before any data, of a trait's cause, an expression's cause, and one cause of both; and the
# variance of a GWAS effect, which uploads do not give.
ONE_CAUSE, SHARED_CAUSE = 1e-4, 1e-5
GWAS_VARIANCE = 1e-4
COLOCALISED = 0.8
LOCUS = ["study", "locus"]


def greedy_loci(hits: DataFrame, flank: int = LOCUS_FLANK) -> DataFrame:
    """Loci of each study, the strongest hit first: it takes all hits within ``flank`` bases, then
    the strongest one left leads the next locus.

    ``hits``: study, chromosome, pos, p, snp.  A gap of more than ``flank`` bases between
    neighbouring hits parts their loci for certain, so every stretch between such gaps
    is worked on by itself."""
    best = F.min(F.struct("p", F.col("snp").isNull(), "snp")).alias("_best")
    places = hits.groupBy("study", "chromosome", "pos").agg(best).select("study", "chromosome", "pos", "_best.p", "_best.snp")
    along = Window.partitionBy("study", "chromosome").orderBy("pos")
    parted = F.coalesce(F.col("pos") - F.lag("pos").over(along) > flank, F.lit(True))
    stretches = places.withColumn("_parted", parted.cast("int")).withColumn("stretch", F.sum("_parted").over(along)).drop("_parted")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos", ignore_index=True)
        pos, free, found = rows.pos.to_numpy(np.int64), np.ones(len(rows), bool), []
        for i in np.lexsort((pos, rows.p)):
            if free[i]:
                a, b = np.searchsorted(pos, [pos[i] - flank, pos[i] + flank + 1])
                taken = pos[a:b][free[a:b]]
                free[a:b] = False
                found.append((rows.study[i], rows.chromosome[i], rows.snp[i], pos[i], rows.p[i], taken[0], taken[-1], len(taken)))
        return pd.DataFrame(found)

    schema = "study string, chromosome int, lead_snp string, lead_pos int, lead_p double, start_pos int, end_pos int, n_positions bigint"
    loci = stretches.groupBy("study", "chromosome", "stretch").applyInPandas(run, schema)
    order = Window.partitionBy("study").orderBy("lead_p", "chromosome", "lead_pos")
    return loci.select("study", F.row_number().over(order).alias("locus"), *loci.columns[1:])


def gwas_loci(wh: Warehouse) -> DataFrame:
    """The independent genome-wide significant loci of every study."""
    return wh.table("gwas_loci")


def cross_trait_loci(wh: Warehouse) -> DataFrame:
    """Loci of all studies merged into regions, where leads lie within 500 kb of the next one."""
    along = Window.partitionBy("chromosome").orderBy("lead_pos")
    parted = F.coalesce(F.col("lead_pos") - F.lag("lead_pos").over(along) > LOCUS_FLANK, F.lit(True)).cast("int")
    # The sum runs over all rows with the same position, so equal leads stay together.
    regions = wh.table("gwas_loci").withColumn("_parted", parted).withColumn("_region", F.sum("_parted").over(along))
    top = F.min(F.struct("lead_p", "study", "locus", "lead_snp", "lead_pos"))
    return regions.groupBy("chromosome", "_region").agg(
        F.min("start_pos").alias("start_pos"), F.max("end_pos").alias("end_pos"), F.count(F.lit(1)).alias("n_loci"),
        F.count_distinct("study").alias("n_studies"), F.array_sort(F.collect_set("study")).alias("studies"),
        top["study"].alias("top_study"), top["lead_snp"].alias("top_snp"), top["lead_pos"].alias("top_pos"),
    ).drop("_region")


def nearest_genes(leads: DataFrame, genes: DataFrame) -> DataFrame:
    """The genes closest to each lead, however far: (chromosome, lead_pos, gene_symbol).

    Genes and leads are put in order along the chromosome.  The furthest end so far and
    the next start give the distance; only genes at that distance are then looked up."""
    leads = leads.select("chromosome", "lead_pos").distinct()
    spans = genes.select(F.col("chromosome").cast("int").alias("chromosome"), "gene_symbol", "start_pos", "end_pos")
    null = F.lit(None).cast("int")
    both = leads.select("chromosome", F.col("lead_pos").alias("at"), F.lit(1).alias("lead"), null.alias("start"), null.alias("end")).unionByName(
        spans.select("chromosome", F.col("start_pos").alias("at"), F.lit(0).alias("lead"), F.col("start_pos").alias("start"), F.col("end_pos").alias("end"))
    )
    along = Window.partitionBy("chromosome").orderBy("at", "lead")
    furthest = F.max("end").over(along)
    left = F.when(furthest.isNotNull(), F.greatest(F.lit(0), F.col("at") - furthest))
    right = F.min("start").over(along.rowsBetween(1, Window.unboundedFollowing)) - F.col("at")
    near = both.withColumn("gap", F.least(left, right)).where("lead = 1 and gap is not null").select("chromosome", F.col("at").alias("lead_pos"), "gap")
    ends = [near.where("gap > 0").withColumn("_at", F.col("lead_pos") + sign * F.col("gap")) for sign in (1, -1)]
    found = [
        side.join(spans.withColumnRenamed(name, "_at"), ["chromosome", "_at"]).select("chromosome", "lead_pos", "gene_symbol")
        for side, name in zip(ends, ("start_pos", "end_pos"))
    ]
    over = point_in_interval_join(near.where("gap = 0"), spans.withColumnRenamed("chromosome", "_c"), "chromosome", "lead_pos", "_c", "start_pos", "end_pos")
    return over.select("chromosome", "lead_pos", "gene_symbol").unionByName(found[0]).unionByName(found[1]).distinct()


def locus_candidate_genes(wh: Warehouse) -> DataFrame:
    """For every locus, the nearest genes and those with eQTLs under the peak."""
    loci, genes = wh.table("gwas_loci"), wh.table("dim_gene")
    strong = wh.table("fact_qtl").where(F.col("pvalue") < SUGGESTIVE_P).join(genes.select("gene_id", "gene_symbol"), "gene_id")
    # First one row for each position, gene and tissue, so that no gene weighs much in the join.
    strong = strong.groupBy(F.col("chromosome").cast("int").alias("_c"), "build_37_pos", "gene_symbol", "tissue_id").agg(F.count(F.lit(1)).alias("_n"), F.min("pvalue").alias("_p"))
    under = point_in_interval_join(strong, loci, "_c", "build_37_pos", "chromosome", "start_pos", "end_pos")
    qtls = under.groupBy(*LOCUS, "gene_symbol").agg(F.sum("_n").alias("n_qtls"), F.count_distinct("tissue_id").alias("n_tissues"), F.min("_p").alias("min_qtl_pvalue"))
    nearest = loci.join(nearest_genes(loci, genes), ["chromosome", "lead_pos"]).select(*LOCUS, "gene_symbol", F.lit(True).alias("is_nearest"))
    listed = qtls.join(nearest, [*LOCUS, "gene_symbol"], "full").join(loci.select(*LOCUS, "chromosome", "lead_pos"), LOCUS)

    placed = genes.select("gene_symbol", F.col("chromosome").cast("int").alias("chromosome"), "start_pos", "end_pos")
    gap = F.greatest(F.lit(0), F.col("start_pos") - F.col("lead_pos"), F.col("lead_pos") - F.col("end_pos"))
    gaps = listed.join(placed, ["gene_symbol", "chromosome"]).groupBy(*LOCUS, "gene_symbol").agg(F.min(gap).cast("bigint").alias("gap"))
    rank = F.rank().over(Window.partitionBy(*LOCUS).orderBy(F.col("min_qtl_pvalue").asc_nulls_last()))
    return listed.join(gaps, [*LOCUS, "gene_symbol"], "left").select(
        *LOCUS, "gene_symbol", "gap", F.coalesce("is_nearest", F.lit(False)).alias("is_nearest"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_qtls", "n_tissues")),
        "min_qtl_pvalue", F.when(F.col("min_qtl_pvalue").isNotNull(), rank).alias("qtl_rank"),
    )


def gwas_best(wh: Warehouse) -> DataFrame:
    """The smallest valid p-value of each study at each position: (study, chromosome, pos, gwas_p)."""
    rows = wh.table("gwas_located").where(F.col("p").between(0, 1))
    return rows.groupBy("study", "chromosome", "pos").agg(F.min("p").alias("gwas_p"))


def trait_tissue_enrichment(wh: Warehouse) -> DataFrame:
    """Whether a study's hits are eQTLs of a tissue more often than chance."""
    tested = tested_associations(wh).groupBy("tissue_id", F.col("chromosome").cast("int").alias("chromosome"), F.col("build_37_pos").alias("pos")).agg(F.min("pvalue").alias("_q"))
    hit, qtl = F.col("gwas_p") < SUGGESTIVE_P, F.col("_q") < SUGGESTIVE_P
    counts = tested.join(gwas_best(wh), ["chromosome", "pos"]).groupBy("study", "tissue_id").agg(
        F.count(F.lit(1)).alias("n_tested"), F.count_if(hit).alias("n_hits"), F.count_if(qtl).alias("n_qtls"), F.count_if(hit & qtl).alias("n_both")
    )
    both, b, c = F.col("n_both"), F.col("n_hits") - F.col("n_both"), F.col("n_qtls") - F.col("n_both")
    d = F.col("n_tested") - F.col("n_hits") - c
    odds = (both + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5))
    return counts.withColumns({"odds_ratio": odds, "enrichment_pvalue": hypergeometric_p("n_both", "n_tested", "n_hits", "n_qtls")})


def gwas_expression_smr(wh: Warehouse) -> DataFrame:
    """Whether a trait and a gene's expression are associated through the same top variant."""
    rows = wh.table("fact_qtl").where((F.col("pvalue") >= 0) & (F.col("pvalue") < GENOME_WIDE_P) & (F.abs("tstat") < float("inf")))
    rows = rows.join(wh.table("dim_gene").select("gene_id", "gene_symbol"), "gene_id")
    place = [F.col("chromosome").cast("int").alias("chromosome"), F.col("build_37_pos").alias("pos")]
    # One row for each position first; the best of them depends on the study, which may lack some.
    rows = rows.groupBy("gene_symbol", "tissue_id", *place).agg(F.min(F.struct("pvalue", (-F.abs("tstat")).alias("t"))).alias("_s"))
    top = F.min(F.struct("_s.pvalue", "_s.t", "chromosome", "pos", "gwas_p")).alias("_top")
    tops = rows.join(gwas_best(wh), ["chromosome", "pos"]).groupBy("study", "gene_symbol", "tissue_id").agg(top)
    tops = tops.select("study", "gene_symbol", "tissue_id", "_top.*").withColumn("q", F.pow("t", F.lit(2)))
    g = chi_squared_quantile(F.when(F.col("gwas_p") > 0, F.col("gwas_p")))
    tops = tops.withColumn("g", g)
    chisq = F.when(F.col("gwas_p") == 0, F.col("q")).when((F.col("g") == 0) | (F.col("q") == 0), 0.0).otherwise(F.col("g") * F.col("q") / (F.col("g") + F.col("q")))
    tests = tops.withColumn("smr_chisq", chisq).withColumn("smr_pvalue", normal_p(F.sqrt("smr_chisq")))
    limit = 0.05 / F.count(F.lit(1)).over(Window.partitionBy("study"))
    return tests.select(
        "study", "gene_symbol", "tissue_id", F.col("chromosome").cast("tinyint").alias("chromosome"), F.col("pos").alias("build_37_pos"),
        F.col("pvalue").alias("qtl_pvalue"), "gwas_p", "smr_chisq", "smr_pvalue", (F.col("smr_pvalue") < limit).alias("significant"),
    )


def colocalise_gwas_qtls(wh: Warehouse) -> DataFrame:
    """For every locus and gene with a strong eQTL, one shared causal variant against two distinct ones."""
    loci = wh.table("gwas_loci").select(
        *LOCUS, F.concat_ws(" ", "chromosome", "study").alias("_place"), (F.col("lead_pos") - LOCUS_FLANK).alias("_from"), (F.col("lead_pos") + LOCUS_FLANK).alias("_to")
    )
    traits = gwas_best(wh).withColumn("_on", F.concat_ws(" ", "chromosome", "study")).drop("study")
    traits = point_in_interval_join(traits, loci, "_on", "pos", "_place", "_from", "_to").select(*LOCUS, "chromosome", "pos", "gwas_p")
    square = chi_squared_quantile(F.greatest("gwas_p", F.lit(1e-300)))
    traits = traits.withColumn("g", log_bayes_factor(F.lit(GWAS_VARIANCE), square))

    place = [F.col("chromosome").cast("int").alias("chromosome"), F.col("build_37_pos").alias("pos")]
    best = F.min(F.struct((-F.abs("tstat")).alias("t"), "snp_id", "log_factor"))
    genes = strong_effects(wh).groupBy(*GROUP, *place).agg(best["log_factor"].alias("q"))
    pairs = traits.join(genes, ["chromosome", "pos"])
    group = [*LOCUS, *GROUP]
    # All factors are divided by the largest ones before they leave log space.
    tops = pairs.groupBy(*group).agg(F.max("g").alias("_g"), F.max("q").alias("_q"))
    scaled = pairs.join(tops, group).withColumns({"g": F.exp(F.col("g") - F.col("_g")), "q": F.exp(F.col("q") - F.col("_q"))})
    sums = scaled.groupBy(*group, "_g", "_q").agg(
        F.count(F.lit(1)).alias("n_positions"), F.sum("g").alias("g"), F.sum("q").alias("q"), F.sum(F.col("g") * F.col("q")).alias("same")
    )
    top = F.greatest(F.lit(0.0), F.col("_g"), F.col("_q"), F.col("_g") + F.col("_q"))
    sums = sums.withColumn("_top", top)
    scale = lambda log: F.exp(log - F.col("_top"))
    pair = scale(F.col("_g") + F.col("_q"))
    apart = F.when(F.col("n_positions") == 1, 0.0).otherwise(F.greatest(F.lit(0.0), F.col("g") * F.col("q") - F.col("same")))
    distinct, shared = ONE_CAUSE**2 * apart * pair, SHARED_CAUSE * F.col("same") * pair
    every = scale(F.lit(0.0)) + ONE_CAUSE * (F.col("g") * scale(F.col("_g")) + F.col("q") * scale(F.col("_q"))) + distinct + shared
    share = lambda weight: F.when(weight / every < 1e-9, 0.0).otherwise(weight / every)
    return sums.select(*group, "n_positions", share(distinct).alias("distinct_posterior"), share(shared).alias("shared_posterior"))


def prioritise_trait_genes(wh: Warehouse) -> DataFrame:
    """The genes of every locus, ranked by how many kinds of evidence point at them."""
    key = [*LOCUS, "gene_symbol"]
    listed = locus_candidate_genes(wh).select(*key, "is_nearest", "n_qtls")
    loci = wh.table("gwas_loci").select(
        *LOCUS, F.concat_ws(" ", "chromosome", "study").alias("_place"), (F.col("lead_pos") - LOCUS_FLANK).alias("_from"), (F.col("lead_pos") + LOCUS_FLANK).alias("_to")
    )
    tests = gwas_expression_smr(wh).where("significant").select(F.concat_ws(" ", "chromosome", "study").alias("_on"), "build_37_pos", "gene_symbol", "tissue_id")
    same = point_in_interval_join(tests, loci, "_on", "build_37_pos", "_place", "_from", "_to")
    same = same.groupBy(*key).agg(F.count_distinct("tissue_id").alias("n_smr_tissues"))
    symbols = wh.table("dim_gene").select("ensembl_id", "gene_symbol").distinct()
    shared = colocalise_gwas_qtls(wh).join(symbols, "ensembl_id").groupBy(*key).agg(F.max("shared_posterior").alias("max_shared_posterior"))
    rows = listed.join(same, key, "full").join(shared, key, "full").fillna(0, ["n_qtls", "n_smr_tissues"]).fillna(False, ["is_nearest"])
    signs = [F.col("is_nearest"), F.col("n_smr_tissues") > 0, F.coalesce(F.col("max_shared_posterior") >= COLOCALISED, F.lit(False))]
    rows = rows.withColumn("n_evidence", sum((s.cast("int") for s in signs), F.lit(0)))
    return rows.withColumn("gene_rank", F.rank().over(Window.partitionBy(*LOCUS).orderBy(F.desc("n_evidence"))))
