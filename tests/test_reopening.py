"""Warehouses that outlive their session, and loads that repeat a part of an earlier one."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from qtlforge import jobs
from qtlforge.plans import maintenance, reload
from qtlforge.plans.dimensions import GENE_COLUMNS
from qtlforge.plans.warehouse import Warehouse
from qtlforge.schemas import DIM_GENE, FACT_QTL, GENE_ANNOTATION

from conftest import data_dir


def _same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_a_path_without_a_warehouse_is_refused(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, f"{tmp_path}/nothing")
    assert os.listdir(tmp_path) == []


def test_reloads_end_where_one_load_does(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    changes = reload.reload_redelivered_tissues(wh).collect()
    whole = jobs.load_qtl_files(spark, data_dir("sf0.001"))
    assert _same(wh.table("fact_qtl"), whole)
    assert _same(wh.table("qtl_load_rejects"), jobs.qtl_load_rejects(spark, data_dir("sf0.001")))
    assert changes and all(r.rows_after == r.rows_kept + r.rows_added and r.rows_before == r.rows_kept + r.rows_removed for r in changes)
    slices = {(r.source_id, r.tissue_id) for r in changes}
    assert {tuple(r) for r in whole.select("source_id", "tissue_id").distinct().collect()} - slices

    # A later session goes on with it.  All deliveries again, older ones last, change nothing.
    again = Warehouse.open(spark.newSession(), wh.root, wh.tables_dir)
    raw = again.inputs.qtl_raw
    older = raw.join(again.table("qtl_file_inventory").where("not is_latest"), ["file_path", "delivered_at"], "left_semi")
    assert not older.isEmpty()
    for rows in (raw, older):
        again.redeliver(rows)
    reopened = Warehouse.open(spark, wh.root)
    assert _same(reopened.table("fact_qtl"), whole)
    assert _same(reopened.table("qtl_load_rejects"), jobs.qtl_load_rejects(spark, data_dir("sf0.001")))
    assert reopened.table("dim_gene").columns == ["gene_id", *GENE_COLUMNS]
    with pytest.raises(ValueError):
        reopened.inputs
    with pytest.raises(FileExistsError):
        Warehouse(spark, wh.tables_dir, wh.root)


def test_changes_of_a_slice_count_repeated_rows(spark):
    row = lambda p, chromosome=1, tissue=1: (7, tissue, chromosome, 100, "A", "G", 0.5, None, p, 1)
    frame = lambda *rows: spark.createDataFrame(rows, FACT_QTL)
    before = frame(row(0.01), row(0.01), row(0.02), row(0.03, 2), row(0.04, 1, 2))
    after = frame(row(0.01), row(0.05), row(0.05), row(0.04, 1, 2))
    found = reload.slice_changes(before, after, frame(row(0.1)))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 1, 3, 3, 1, 2, 2), (1, 1, 2, 1, 0, 0, 1, 0)}


def test_gene_ids_stay_when_the_annotation_grows(spark):
    # Genes made up for the test; the second release moves one, drops one and adds one.
    release = lambda *genes: spark.createDataFrame([(i, s, "1", start, None, s, "x") for i, s, start in genes], GENE_ANNOTATION)
    wh = Warehouse(spark, data_dir("sf0.001"))
    symbols = [r.description for r in wh.gene_lines().select("description").where("description not like 'ENSG%'").distinct().limit(4).collect()]
    a, b, c, d = symbols
    held = spark.createDataFrame([(5, "E1", a, 1, 10, None, "x"), (9, "E2", b, 1, 20, None, "x"), (7, "E3", c, 1, 30, None, "x")], DIM_GENE)
    wh.publish("dim_gene", held)
    second = release(("E1", a, 10), ("E2", b, 15), ("E4", d, 5), ("E5", "in no matrix", 1))
    found = maintenance.extend_dim_gene(wh, second).select("gene_id", "ensembl_id", "start_pos", "is_new")
    old = {(5, "E1", 10, False), (9, "E2", 20, False), (7, "E3", 30, False)}
    assert {tuple(r) for r in found.collect()} == old | {(10, "E4", 5, True), (11, "E2", 15, True)}
    assert maintenance.extend_dim_gene(wh, second).where("is_new").isEmpty()
    assert wh.table("dim_gene").count() == 5


def test_overrides_load_files_without_a_tissue(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    before, refused = wh.table("fact_qtl"), wh.table("qtl_load_rejects")
    files = wh.table("qtl_file_inventory")
    one = files.where("n_matches <> 1").orderBy("file_path", F.desc("delivered_at")).first()
    known = files.where(F.col("is_latest") & (F.col("source_name") == one.source_name)).orderBy("tissue_id").first()
    # The second override names a file that has a tissue already, and does nothing.
    overrides = spark.createDataFrame([(one.file_path, 99), (known.file_path, 98)], "file_path string, tissue_id int")
    added = reload.load_overridden_files(wh, overrides)
    assert added.count() > 0 and {r[0] for r in added.select("tissue_id").distinct().collect()} == {99}
    assert _same(wh.table("fact_qtl"), before.unionByName(added))
    still = refused.where(F.col("file_path") != one.file_path)
    assert _same(wh.table("qtl_load_rejects").where(F.col("reason") != "bad_variant"), still.where(F.col("reason") != "bad_variant"))
