"""Hand-sized cases with made-up rows, each worked out by hand."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from qtlforge import schemas
from qtlforge.operators.numbering import dense_numbers
from qtlforge.operators.ranges import point_in_interval_join
from qtlforge.operators.ranking import label_top_tissues, tissue_scores
from qtlforge.plans import analysis, dimensions, gwas, maintenance, qtl_load
from qtlforge.plans.warehouse import Warehouse, warehouse_for

from conftest import data_dir


def test_file_names_match_tissue_stubs(spark):
    tissues = spark.createDataFrame(
        [(1, "Skin", "Skin - Sun Exposed (Lower leg)"), (2, "Brain", "Brain - Caudate (basal ganglia)")],
        "tissue_id tinyint, smts string, smtsd string",
    )
    files = spark.createDataFrame(
        [("c/Skin_Sun_Exposed_Lower_leg_Analysis_cis-eQTLs.txt",), ("c/Brain_Caudate_basal_ganglia_Analysis_cis-eQTLs.txt",)],
        "file_path string",
    )
    got = {r.file_path.split("/")[1][:5]: (r.tissue_key, r.n_matches, r.tissue_id)
           for r in qtl_load.file_tissues(files, tissues).collect()}
    assert got["Skin_"] == ("Skin Sun Exposed", 1, 1)
    # Key "Brain Caudate ba" is not inside stub "Brain Caudate (b": no match, reported.
    assert got["Brain"] == ("Brain Caudate ba", 0, None)


def test_blank_broad_label_is_left_out(spark):
    sheet = spark.createDataFrame(
        [("S1", "", "Stomach", None, None, None, None, None), ("S2", "Stomach", "Stomach", None, None, None, None, None)],
        schemas.SAMPLE_ATTRIBUTES,
    )
    fixes = spark.createDataFrame([], schemas.TISSUE_FIXES)
    rows = [tuple(r) for r in dimensions.build_dim_tissue(sheet, fixes).collect()]
    assert rows == [(1, "Stomach", "Stomach")]


def test_dense_ids_share_one_id_per_key(spark):
    df = spark.createDataFrame([("B", 0), ("A", 1), ("A", 2), ("C", 3)], "ensembl_id string, k int")
    got = {r.k: r.gene_id for r in dense_numbers(df, ["ensembl_id"], "gene_id").collect()}
    assert got == {0: 2, 1: 1, 2: 1, 3: 3}


def test_tissue_ranks_and_other_label(spark):
    best = {1: 1e-3, 2: 1e-9, 3: 1e-5, 4: 1e-5, 5: 1e-7, 6: 1e-8}
    rows = spark.createDataFrame([("G", t, p) for t, p in best.items()] + [("G", 1, 0.05)],
                                 "target string, tissue_id int, pvalue double")
    ranked = tissue_scores(rows, ["target"]).withColumn("smts", F.lit("label"))
    got = {r.tissue_id: (r.tissue_rank, r.shown) for r in ranked.select(
        "tissue_id", "tissue_rank", label_top_tissues().alias("shown")).collect()}
    assert {t: rank for t, (rank, _) in got.items()} == {1: 6, 2: 1, 3: 4, 4: 5, 5: 3, 6: 2}
    assert {t for t, (_, shown) in got.items() if shown == "Other"} == {1, 4}


def test_peak_window_boundaries(spark):
    located = spark.createDataFrame(
        [("s", "lead", 7, 100000, 1e-20), ("s", "a", 7, 80000, 0.1), ("s", "b", 7, 80001, 0.1),
         ("s", "c", 7, 119999, 0.1), ("s", "d", 7, 120000, 0.1)],
        "study string, snp string, chromosome int, pos int, p double",
    )
    regions = spark.createDataFrame([(1, 7, 1, 2_000_000)], schemas.SEARCH_REGIONS)
    windows = gwas.peak_windows(located, regions).collect()
    assert [(w.lead_pos, w.window_start, w.window_end) for w in windows] == [(100000, 80001, 119999)]
    eqtls = spark.createDataFrame([(7, 80001), (7, 80002)], "chromosome int, build_37_pos int")
    w = gwas.peak_windows(located, regions).withColumnRenamed("chromosome", "w_chrom")
    inside = point_in_interval_join(eqtls, w, "chromosome", "build_37_pos", "w_chrom", "window_start", "window_end",
                                    strict=True)
    assert [r.build_37_pos for r in inside.collect()] == [80002]


def test_prune_keeps_equal_and_missing_p(spark):
    folder = tempfile.mkdtemp(prefix="legacy-")
    rows = [("ENSG1", 1, 10, 0.0, 0.0, p, "c") for p in (0.0, 0.0999, 0.1, 0.5)] + [("ENSG1", 1, 10, 0.0, 0.0, None, "c")]
    spark.createDataFrame(rows, schemas.QTL_LEGACY).write.parquet(os.path.join(folder, "qtl_legacy.parquet"))
    kept = sorted((r.pvalue is None, r.pvalue or 0.0) for r in maintenance.prune_fact_pvalues(Warehouse(spark, folder)).collect())
    assert kept == [(False, 0.0), (False, 0.0999), (False, 0.1), (True, 0.0)]


def test_unknown_gene_gives_no_rows_and_the_full_schema(spark):
    wh = warehouse_for(spark, data_dir("odd"))
    df = analysis.gene_qtls(wh, genes=["NO_SUCH_GENE"])
    assert df.count() == 0
    assert df.columns == ["gene_symbol", "chromosome", "build_37_pos", "A1", "A2", "pvalue", "smts", "smtsd", "tissue_rank"]


def test_listed_genes_filter_the_expression_scan(spark):
    wh = warehouse_for(spark, data_dir("odd"))
    whole = analysis.gene_expression(wh)
    some = [r[0] for r in whole.select("gene_symbol").distinct().limit(2).collect()]
    picked = analysis.gene_expression(wh, genes=[g.lower() for g in some])
    expected = whole.where(F.upper("gene_symbol").isin(*[g.upper() for g in some]))
    assert picked.exceptAll(expected).count() == 0 and expected.exceptAll(picked).count() == 0
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "In(gene_id" in plan or "EqualTo(gene_id" in plan


def test_expression_specificity_is_a_proper_index(spark):
    rows = analysis.expression_specificity(warehouse_for(spark, data_dir("odd"))).collect()
    assert rows
    for r in rows:
        assert r.n_tissues >= 1
        if r.tau is not None:
            assert -1e-12 <= r.tau <= 1 + 1e-12
        else:
            assert r.n_tissues == 1 or r.top_median_rpkm <= 0
