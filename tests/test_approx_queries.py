"""The approximate queries against their exact counterparts on the test tables."""

from __future__ import annotations

import pytest

from qtlforge import jobs

from conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_profile_within_bound(spark, folder):
    exact = {r["step"]: r for r in jobs.load_profile(spark, data_dir(folder)).collect()}
    approx = {r["step"]: r for r in jobs.distinct_profile_approx(spark, data_dir(folder)).collect()}
    assert set(approx) == set(exact)
    for step, r in approx.items():
        assert r["rows"] == exact[step]["rows"]
        assert r["approx_distinct_genes"] <= r["rows"]
        assert abs(r["approx_distinct_genes"] - exact[step]["distinct_genes"]) <= 0.05 * exact[step]["distinct_genes"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expression_quartiles_within_rank_bound(spark, folder):
    values: dict[tuple, list[float]] = {}
    for r in jobs.gene_expression(spark, data_dir(folder)).select("gene_symbol", "tissue_id", "rpkm").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    got = jobs.expression_quantiles_approx(spark, data_dir(folder)).collect()
    assert {(r["gene_symbol"], r["tissue_id"]) for r in got} == set(values)
    for r in got:
        vs = values[(r["gene_symbol"], r["tissue_id"])]
        n = len(vs)
        assert r["n"] == n
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            x = r[col]
            assert x in vs
            below, at_or_below = sum(v < x for v in vs), sum(v <= x for v in vs)
            assert below - (0.01 * n + 1) <= p * n <= at_or_below + 0.01 * n + 1
