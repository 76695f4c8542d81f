"""Loci and their genes against plain loops over the same rows."""

from __future__ import annotations

import math
import random
from itertools import product

import pandas as pd
import pytest
from qtlforge.plans import loci
from qtlforge.plans.warehouse import warehouse_for

from conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _plain_loci(hits: list[tuple]) -> list[tuple]:
    found = []
    for study in sorted({h[0] for h in hits}):
        left, number = [h for h in hits if h[0] == study], 0
        while left:
            lead = min(left, key=lambda h: (h[3], h[1], h[2], h[4] is None, h[4] or ""))
            own = [h for h in left if h[1] == lead[1] and abs(h[2] - lead[2]) <= 500_000]
            left = [h for h in left if h not in own]
            number += 1
            places = {h[2] for h in own}
            found.append((study, number, lead[1], lead[4], lead[2], lead[3], min(places), max(places), len(places)))
    return found


def test_loci_equal_those_of_a_plain_greedy_loop(spark):
    draw = random.Random(8)
    hits = [("made up", 1, 1_000_000, 1e-20, "a"), ("made up", 1, 1_400_000, 1e-10, None), ("made up", 1, 1_800_000, 1e-9, "c")]
    # Chains of hits with ties in p-value, position and name, and repeated rows.
    for study, chromosome in product(("s", "t"), (1, 2)):
        hits += [(study, chromosome, draw.randrange(0, 9_000_000, 100_000), 10.0 ** -draw.randint(8, 12), draw.choice(["x", "y", None])) for _ in range(120)]
    frame = spark.createDataFrame(hits, "study string, chromosome int, pos int, p double, snp string")
    assert sorted(tuple(r) for r in loci.greedy_loci(frame).collect()) == _plain_loci(hits)


def test_nearest_genes_at_any_distance(spark):
    draw = random.Random(3)
    genes = [(f"g{i}", draw.randint(1, 2), s := draw.randrange(0, 5000, 50), s + draw.randrange(0, 300, 50)) for i in range(40)]
    leads = [(c, x) for c in (1, 2, 3) for x in range(0, 6000, 25)]
    frame = spark.createDataFrame([(g, c, s, e) for g, c, s, e in genes if c < 3], "gene_symbol string, chromosome tinyint, start_pos int, end_pos int")
    expected = set()
    for c, x in leads:
        gaps = {g: max(0, s - x, x - e) for g, k, s, e in genes if k == c}
        expected |= {(c, x, g) for g, gap in gaps.items() if gap == min(gaps.values())}
    found = loci.nearest_genes(spark.createDataFrame(leads, "chromosome int, lead_pos int"), frame)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


@pytest.fixture(scope="module", params=FOLDERS)
def tables(spark, request):
    """The warehouse of a folder, and its tables as plain rows."""
    wh = warehouse_for(spark, data_dir(request.param))
    names = ("gwas_loci", "gwas_located", "dim_gene", "fact_qtl")
    return wh, {n: wh.table(n).toPandas().astype(object).where(lambda d: d.notna(), None) for n in names}


def _best(located: pd.DataFrame) -> dict:
    best = {}
    for r in located.itertuples():
        if r.p is not None and 0 <= r.p <= 1:
            key = r.study, r.chromosome, r.pos
            best[key] = min(best.get(key, 1.0), r.p)
    return best


def test_regions_join_loci_by_chains_of_leads(tables):
    wh, t = tables
    expected = []
    for chromosome, own in t["gwas_loci"].groupby("chromosome"):
        rows, regions = sorted(own.itertuples(), key=lambda r: r.lead_pos), []
        for r in rows:
            if not regions or r.lead_pos - regions[-1][-1].lead_pos > 500_000:
                regions.append([])
            regions[-1].append(r)
        for g in regions:
            top, studies = min(g, key=lambda r: (r.lead_p, r.study, r.locus)), sorted({r.study for r in g})
            expected.append((chromosome, min(r.start_pos for r in g), max(r.end_pos for r in g), len(g), len(studies), studies, top.study, top.lead_snp, top.lead_pos))
    assert sorted(tuple(r) for r in loci.cross_trait_loci(wh).collect()) == sorted(expected)


def test_candidate_genes(tables):
    wh, t = tables
    symbols, expected = {g.gene_id: g.gene_symbol for g in t["dim_gene"].itertuples()}, set()
    for l in t["gwas_loci"].itertuples():
        gaps, qtls = {}, {}
        for g in t["dim_gene"].itertuples():
            if g.chromosome == l.chromosome:
                gap = max(0, g.start_pos - l.lead_pos, l.lead_pos - g.end_pos)
                gaps[g.gene_symbol] = min(gap, gaps.get(g.gene_symbol, gap))
        for f in t["fact_qtl"].itertuples():
            if f.chromosome == l.chromosome and l.start_pos <= f.build_37_pos <= l.end_pos and f.pvalue < 1e-5:
                qtls.setdefault(symbols[f.gene_id], []).append(f)
        nearest = {s for s, gap in gaps.items() if gap == min(gaps.values())}
        least = {s: min(f.pvalue for f in q) for s, q in qtls.items()}
        for s in nearest | set(qtls):
            rank = 1 + sum(p < least[s] for p in least.values()) if s in least else None
            expected.add((l.study, l.locus, s, gaps.get(s), s in nearest, len(qtls.get(s, [])), len({f.tissue_id for f in qtls.get(s, [])}), least.get(s), rank))
    assert {tuple(r) for r in loci.locus_candidate_genes(wh).collect()} == expected


def test_ranked_genes_count_the_evidence(tables):
    wh, t = tables
    candidates = {tuple(r)[:3]: r for r in loci.locus_candidate_genes(wh).collect()}
    places = {(l.study, l.locus): l for l in t["gwas_loci"].itertuples()}
    smr, shared = {}, {}
    for r in loci.gwas_expression_smr(wh).where("significant").collect():
        for (study, locus), l in places.items():
            if study == r.study and l.chromosome == r.chromosome and abs(l.lead_pos - r.build_37_pos) <= 500_000:
                smr.setdefault((study, locus, r.gene_symbol), set()).add(r.tissue_id)
    for r in loci.colocalise_gwas_qtls(wh).collect():
        for s in {g.gene_symbol for g in t["dim_gene"].itertuples() if g.ensembl_id == r.ensembl_id}:
            shared[r.study, r.locus, s] = max(shared.get((r.study, r.locus, s), 0.0), r.shared_posterior)
    expected = {}
    for key in {*candidates, *smr, *shared}:
        c = candidates.get(key)
        near, top = bool(c and c.is_nearest), shared.get(key)
        expected[key] = near, c.n_qtls if c else 0, len(smr.get(key, ())), top, near + (key in smr) + (top is not None and top >= 0.8)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in loci.prioritise_trait_genes(wh).collect()}
    assert set(found) == set(expected)
    for key, row in expected.items():
        rank = 1 + sum(other[4] > row[4] for k, other in expected.items() if k[:2] == key[:2])
        assert found[key][:3] == row[:3] and found[key][3] == (None if row[3] is None else pytest.approx(row[3])) and found[key][4:] == (row[4], rank)
