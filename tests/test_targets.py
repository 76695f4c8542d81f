"""Queries for regions, SNPs and positions that the caller names: the same rows as
the run over everything, with the targets pushed into the fact scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from qtlforge.plans import analysis
from qtlforge.plans.warehouse import warehouse_for

from conftest import data_dir


@pytest.fixture(scope="module")
def wh(spark):
    return warehouse_for(spark, data_dir("sf0.001"))


def _site(wh):
    """A variant position that some association has."""
    return wh.table("fact_qtl").orderBy("pvalue", "chromosome", "build_37_pos").first()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_of_the_caller(wh):
    site = _site(wh)
    lo, hi = site.build_37_pos - 300_000, site.build_37_pos + 300_000
    got = analysis.region_qtls(wh, regions=[(site.chromosome, lo, hi)])
    inside = (F.col("chromosome") == site.chromosome) & F.col("build_37_pos").between(lo, hi)
    assert got.count() == wh.table("fact_qtl").where(inside).count() > 0
    assert {r.region for r in got.collect()} == {1}
    assert f"GreaterThanOrEqual(build_37_pos,{lo})" in _plan(got)


def test_region_over_several_tiles_and_two_chromosomes(wh):
    got = analysis.region_qtls(wh, regions=[(1, 0, 300_000_000), ("2", 5, 4)])
    assert got.count() == wh.table("fact_qtl").where("chromosome = 1").count() > 0


def test_variants_at_one_position(wh):
    site = _site(wh)
    here = f"chromosome = {site.chromosome} AND build_37_pos = {site.build_37_pos}"
    got = analysis.variant_summary(wh, positions=[(site.chromosome, site.build_37_pos)])
    assert sorted(got.collect()) == sorted(analysis.variant_summary(wh).where(here).collect()) != []
    assert "build_37_pos" in _plan(got).split("PushedFilters")[1]


def test_listed_snps_give_their_rows_of_the_whole_run(wh):
    for query in (analysis.snp_qtls, analysis.genes_near_snp):
        every = query(wh)
        snp = every.agg(F.min("snp")).first()[0]
        assert sorted(query(wh, snps=[snp]).collect()) == sorted(every.where(F.col("snp") == snp).collect()) != []


def test_listed_genes_come_by_pvalue(wh):
    gene = wh.table("fact_qtl").join(wh.table("dim_gene"), "gene_id").groupBy("gene_symbol").count().orderBy(F.desc("count")).first()[0]
    found = [r.pvalue for r in analysis.gene_qtls(wh, genes=[gene]).collect()]
    assert found == sorted(found) and len(found) > 1
