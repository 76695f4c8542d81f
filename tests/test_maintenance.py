"""Table swaps of the maintenance jobs: the new table replaces the old in the
catalog, the old one stays readable as ``_old``, and reruns are stable."""

from __future__ import annotations

from pyspark.sql import functions as F

from qtlforge.plans import maintenance
from qtlforge.plans.warehouse import Warehouse

from conftest import data_dir

FOLDER = data_dir("odd")


def _view(wh: Warehouse, name: str):
    return wh.spark.table(f"{wh.database}.{name}")


def test_prune_swaps_in_the_pruned_table(spark):
    wh = Warehouse(spark, FOLDER)
    pruned = maintenance.prune_fact_pvalues(wh)
    legacy = wh.inputs.qtl_legacy
    keep = (F.col("pvalue") <= 0.1) | F.col("pvalue").isNull()
    assert pruned.count() == legacy.where(keep).count()
    assert _view(wh, "qtl_legacy").count() == legacy.where(keep).count()
    assert _view(wh, "qtl_legacy_old").count() == legacy.count()
    assert _view(wh, "qtl_legacy").where(F.col("pvalue") > 0.1).count() == 0


def test_drop_tissue_members_keeps_other_ids(spark):
    wh = Warehouse(spark, FOLDER)
    before = {r.tissue_id: (r.smts, r.smtsd) for r in wh.table("dim_tissue").collect()}
    cells = [t for t, (smts, _) in before.items() if smts == "Cells"]
    ids = spark.createDataFrame([(t,) for t in cells] + [(120,)], "tissue_id tinyint")
    after = {r.tissue_id: (r.smts, r.smtsd) for r in maintenance.drop_tissue_members(wh, ids).collect()}
    assert after == {t: v for t, v in before.items() if t not in cells}
    assert _view(wh, "dim_tissue").count() == len(after)
    assert _view(wh, "dim_tissue_old").count() == len(before)


def test_migration_sets_the_old_fact_aside(spark):
    wh = Warehouse(spark, FOLDER)
    migrated = maintenance.migrate_legacy_qtl(wh)
    assert _view(wh, "fact_qtl_legacy_old").count() == wh.inputs.qtl_legacy.count()
    assert _view(wh, "fact_qtl_legacy").count() == migrated.count()
    assert migrated.where(F.col("pvalue") >= 0.1).count() == 0


def test_backfill_slices_equal_one_write(spark):
    wh = Warehouse(spark, FOLDER)
    sliced = maintenance.backfill_qtl_slice(wh)
    whole = maintenance.migrated_fact(wh.inputs.qtl_legacy, wh.table("dim_gene_rekeyed")).where(
        F.col("tissue_id").isin(*maintenance.BACKFILL_TISSUES)
    )
    assert sliced.count() == whole.count()
    assert sliced.drop("bucket").exceptAll(whole.select(*[c for c in sliced.columns if c != "bucket"])).count() == 0
    assert sliced.where(F.col("bucket") != F.pmod(F.col("chromosome").cast("int"), F.lit(10))).count() == 0


def test_init_warehouse_twice_gives_the_same_tables(spark):
    first = Warehouse(spark, FOLDER)
    second = Warehouse(spark, FOLDER)
    a = maintenance.init_warehouse(first).collect()
    b = maintenance.init_warehouse(second).collect()
    assert a == b
    for name in ("dim_gene", "dim_tissue", "fact_qtl", "fact_expr"):
        assert _view(first, name).count() == 0
        assert _view(first, name).schema == _view(second, name).schema


def test_gwas_quarantine(spark):
    wh = Warehouse(spark, FOLDER)
    checked = maintenance.read_gwas_uploads(wh)
    valid = _view(wh, "gwas_valid").count()
    quarantined = _view(wh, "gwas_quarantine")
    assert valid + quarantined.count() == wh.inputs.gwas_stats.count() == checked.count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_target_arguments_restrict_without_changing_values(spark):
    from qtlforge.plans import analysis
    from qtlforge.plans.warehouse import warehouse_for

    wh = warehouse_for(spark, FOLDER)
    whole = analysis.gene_qtls(wh)
    some = [r[0] for r in whole.select("gene_symbol").distinct().limit(3).collect()]
    picked = analysis.gene_qtls(wh, genes=[g.lower() for g in some])
    expected = whole.where(F.upper("gene_symbol").isin(*[g.upper() for g in some]))
    assert picked.exceptAll(expected).count() == 0 and expected.exceptAll(picked).count() == 0
    snps = [r[0] for r in analysis.snp_qtls(wh).select("snp").distinct().limit(2).collect()]
    assert analysis.snp_qtls(wh, snps=snps).exceptAll(analysis.snp_qtls(wh).where(F.col("snp").isin(*snps))).count() == 0
    zoomed = analysis.gwas_qtl_overlay(wh, zoom=(0.0, 50.0))
    assert zoomed.where((F.col("x_mb") <= 0.0) | (F.col("x_mb") >= 50.0)).count() == 0
