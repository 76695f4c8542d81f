"""Loading single slices again, and the integrity audit on a damaged warehouse."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from qtlforge.plans import maintenance, qtl_load
from qtlforge.plans.warehouse import Warehouse

from conftest import data_dir


def test_a_redelivered_tissue_replaces_only_its_slice(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    before = wh.table("fact_qtl")
    rejected = wh.table("qtl_load_rejects").count()
    one = before.groupBy("source_id", "tissue_id").agg(F.count_distinct("chromosome").alias("n")).orderBy(F.desc("n"), "source_id", "tissue_id").first()
    assert one.n > 1
    own = (F.col("source_id") == one.source_id) & (F.col("tissue_id") == one.tissue_id)
    path = qtl_load.with_source_ids(wh.table("qtl_file_inventory"), wh.table("dim_data_source")).where(own & F.col("is_latest")).first().file_path
    stays = before.where(own).agg(F.min("chromosome")).first()[0]
    rows = wh.inputs.qtl_raw.where((F.col("file_path") == path) & F.col("snp_id").startswith(f"{stays}_"))
    # A variant id and a cohort made up for the test: both rows are refused.
    bad = rows.where("pvalue < 0.1").limit(1).withColumn("snp_id", F.lit("not a variant"))
    unknown = rows.where("pvalue < 0.1").limit(1).withColumn("file_path", F.concat(F.lit("unknown-cohort/"), "file_path"))

    after = wh.redeliver(rows.unionByName(bad).unionByName(unknown))

    assert [r[0] for r in after.where(own).select("chromosome").distinct().collect()] == [stays]
    assert after.where(~own).exceptAll(before.where(~own)).isEmpty()
    assert after.where(~own).count() == before.where(~own).count()
    written = [d for d in os.listdir(f"{wh.root}/fact_qtl_slices/load=2") if "=" in d]
    assert written == [f"source_id={one.source_id}"]
    assert spark.table(f"{wh.database}.fact_qtl").count() == after.count()
    reasons = wh.table("qtl_load_rejects").groupBy("reason").count().collect()
    assert sum(r["count"] for r in reasons) == rejected + 2
    assert "no_source" in {r.reason for r in reasons}


def test_integrity_audit_counts_planted_faults(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    gene, tissue = wh.table("dim_gene"), wh.table("dim_tissue")
    qtl, cells = wh.table("fact_qtl"), wh.table("fact_expr")
    assert {r.violations for r in maintenance.check_integrity(wh).collect()} == {0}

    def changed(df, key, **values):
        """One row of ``df``, with the given columns changed."""
        row = df.orderBy(key).limit(1)
        return row.withColumns({c: F.lit(v).cast(df.schema[c].dataType) for c, v in values.items()})

    wh.publish("dim_gene", gene.unionByName(changed(gene, "gene_id")).unionByName(changed(gene, "gene_id", gene_id=10**6, gene_symbol=None)))
    wh.publish("dim_tissue", tissue.unionByName(changed(tissue, "tissue_id")))
    for values in ({"tissue_id": 120}, {"source_id": 120}, {"source_id": 121}, {"gene_id": None}):
        qtl = qtl.unionByName(changed(wh.table("fact_qtl"), "gene_id", **values))
    wh.publish("fact_qtl", qtl)
    for values in ({"gene_id": -1}, {"tissue_id": 120}, {"source_id": 120}, {"rpkm": None}):
        cells = cells.unionByName(changed(wh.table("fact_expr"), "gene_id", **values))
    wh.publish("fact_expr", cells)

    assert {r.rule: r.violations for r in maintenance.check_integrity(wh).collect()} == {
        "dim_gene_id_unique": 2,
        "dim_tissue_id_unique": 2,
        "dim_gene_not_null": 1,
        "fact_qtl_tissue_fk": 1,
        "fact_qtl_source_fk": 2,
        "fact_expr_gene_fk": 1,
        "fact_expr_tissue_fk": 1,
        "fact_expr_source_fk": 1,
        "fact_qtl_not_null": 1,
        "fact_expr_rpkm_not_null": 1,
    }
