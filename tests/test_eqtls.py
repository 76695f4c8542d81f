"""Significant genes, credible sets and combined effects, on hand-worked rows."""

from __future__ import annotations

import math
from math import comb

import numpy as np
import pytest
from qtlforge.plans import eqtls


def _rows(spark, monkeypatch, rows):
    """Make the plans read these associations: (source, tissue, gene, variant, beta, tstat, p)."""
    columns = "source_name string, tissue_id tinyint, ensembl_id string, snp_id string, beta double, tstat double, pvalue double, chromosome tinyint, build_37_pos int"
    frame = spark.createDataFrame([(*r, 1, 5) for r in rows], columns)
    monkeypatch.setattr(eqtls, "tested_associations", lambda wh: frame)


def test_false_discovery_rates_with_tied_p_values(spark, monkeypatch):
    p = {"g1": [0.001, 0.5], "g2": [0.004, 0.004, 0.9], "g3": [0.012], "g4": [0.012], "g5": [0.4, 0.9]}
    rows = [("s", 1, g, f"v{9 - k}", 1.0, 1.0, x) for g, values in p.items() for k, x in enumerate(values)]
    rows.append(("s", 1, "g1", "v9", 1.0, 1.0, 0.7))  # a repeated variant counts once
    _rows(spark, monkeypatch, rows)
    found = {r.ensembl_id: r for r in eqtls.discover_egenes(None).collect()}
    gene_p = {"g1": 0.002, "g2": 0.012, "g3": 0.012, "g4": 0.012, "g5": 0.8}
    assert {g: round(r.gene_pvalue, 12) for g, r in found.items()} == gene_p
    assert {g: round(r.qvalue, 12) for g, r in found.items()} == {"g1": 0.01, "g2": 0.015, "g3": 0.015, "g4": 0.015, "g5": 0.8}
    assert found["g2"].top_snp_id == "v8" and found["g1"].n_variants == 2 and not found["g5"].is_egene


def test_credible_sets_with_very_strong_effects(spark, monkeypatch):
    rows = [("s", 1, "g", "a", 1.0, 50.0, 0.0), ("s", 1, "g", "b", 1.0, 50.0, 0.0), ("s", 1, "g", "c", 1.0, 49.0, 1e-200)]
    rows += [("s", 1, "g", "a", 2.0, 1.0, 0.3), ("s", 1, "g", "d", 0.0, 60.0, 0.0), ("s", 2, "g", "a", 1.0, 5.0, 1e-6)]
    _rows(spark, monkeypatch, rows)
    found = [(r.snp_id, r.set_rank, r.posterior) for r in eqtls.fine_map_qtls(None).orderBy("set_rank").collect()]
    assert [f[:2] for f in found] == [("a", 1), ("b", 2)]
    assert found[0][2] == found[1][2] == pytest.approx(0.5, abs=1e-6)


def test_combined_effects(spark, monkeypatch):
    effects = {"same": [(0.5, 5.0), (0.5, 2.0)], "apart": [(0.4, 8.0), (-0.3, -3.0), (0.1, 1.0)], "one": [(1.0, 2.0)], "huge": [(2.0, 60.0), (2.0, 50.0)]}
    rows = [("s", k, "g", v, b, t, 0.5) for v, found in effects.items() for k, (b, t) in enumerate(found)]
    _rows(spark, monkeypatch, rows)
    found = {r.snp_id: r for r in eqtls.meta_analyse_qtls(None).collect()}
    assert set(found) == {"same", "apart", "huge"}
    for name, r in found.items():
        b, t = np.array(effects[name]).T
        w = (t / b) ** 2
        mean, error = (w * b).sum() / w.sum(), 1 / math.sqrt(w.sum())
        q = (w * (b - mean) ** 2).sum()
        q = 0 if q < 1e-9 else q
        p = math.erfc(abs(mean / error) / math.sqrt(2))
        expected = [len(b), mean, error, p if p >= 1e-300 else 0, q, max(0, 1 - (len(b) - 1) / q) if q else 0]
        assert [r.n_slices, r.meta_beta, r.meta_se, r.meta_pvalue, r.cochran_q, r.i_squared] == pytest.approx(expected, rel=1e-9)
    assert found["huge"].meta_pvalue == 0 and found["same"].i_squared == 0
