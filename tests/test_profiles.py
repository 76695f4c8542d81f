"""Expression profiles against plain loops over the same cells."""

from __future__ import annotations

import math
import re
from statistics import NormalDist

import numpy as np
import pytest

from qtlforge import jobs
from qtlforge.plans import profiles
from qtlforge.plans.warehouse import warehouse_for
from qtlforge.schemas import FACT_EXPR

from conftest import data_dir


class Tables:
    """A stand-in for a warehouse that holds the given tables."""

    def __init__(self, **tables):
        self.table = tables.get


def _pearson(pairs) -> float | None:
    x, y = np.array(pairs, float).reshape(-1, 2).T
    if len(x) < 2 or np.ptp(x) < 1e-9 or np.ptp(y) < 1e-9:
        return None
    return round(float(np.corrcoef(x, y)[0, 1]), 9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_samples_against_the_profiles_of_all_others(spark, folder):
    wh = warehouse_for(spark, data_dir(folder))
    tissues = {(r.source_name, r.sample_id): r.tissue_id for r in wh.table("sample_tissue_map").collect()}
    lines, headers = {}, {}
    for r in wh.table("matrix_samples").orderBy("sample_pos").collect():
        headers.setdefault(r.file_path, []).append((r.sample_pos, r.sample_id, tissues[r.source_name, r.sample_id]))
    for r in wh.gene_lines().collect():
        cells = r.line.split("\t")
        values = []
        for at, _, _ in headers[r.file_path]:
            try:
                v = float(cells[at])
            except (ValueError, IndexError):
                v = -1.0
            values.append(math.log2(1 + v) if 0 <= v < math.inf else None)
        lines.setdefault(r.file_path, []).append(values)
    found = {(r.file_path, r.sample_id): tuple(r)[2:] for r in profiles.check_sample_tissues(wh).collect()}
    assert len(found) == sum(map(len, headers.values()))
    for path, samples in headers.items():
        for i, (_, name, own) in enumerate(samples):
            best = None
            for tissue in sorted({t for _, _, t in samples if t is not None}):
                others = [k for k, s in enumerate(samples) if s[2] == tissue and k != i]
                pairs = []
                for values in lines[path]:
                    profile = [values[k] for k in others if values[k] is not None]
                    if profile and values[i] is not None:
                        pairs.append((values[i], sum(profile) / len(profile)))
                if (c := _pearson(pairs)) is not None and (best is None or c > best[1] + 2e-9):
                    best = tissue, c
            got = found[path, name]
            assert got[0] == own
            if best is None:
                assert got[1:] == (None, None, None)
            else:
                assert got[1:] == (best[0], pytest.approx(best[1], abs=2e-9), None if own is None else own == best[0])


def _cells(spark, rows):
    return spark.createDataFrame(rows, FACT_EXPR)


def test_partners_of_every_gene(spark, monkeypatch):
    monkeypatch.setattr(profiles, "BLOCK", 20)
    draw = np.random.default_rng(5)
    base = draw.integers(0, 6, (4, 30))
    values = {g: base[g % 4] * (1 + g % 3) + draw.integers(0, 3, 30) for g in range(70)}
    values |= {70: np.full(30, 2), 71: values[3], 72: values[3]}  # one without variance, and copies
    rows = [(g, 1, s % 2, f"s{s}", float(v)) for g, row in values.items() for s, v in enumerate(row) if draw.random() < 0.8]
    rows += [(73, 1, 0, "s0", 1.0), (73, 1, 0, "s2", 5.0), (1, 1, 0, "s0", -3.0)]
    genes = spark.createDataFrame([(g, f"E{g:02d}") for g in range(74)], "gene_id int, ensembl_id string")
    cells = _cells(spark, rows)
    wh = Tables(gene_profiles=profiles.gene_profiles(cells, genes))
    known = {}
    for g, _, source, sample, v in rows:
        if v >= 0:
            x = math.log2(1 + v)
            known.setdefault(f"E{g:02d}", {})[source, sample] = max(x, known.get(f"E{g:02d}", {}).get((source, sample), x))
    found = {}
    for r in profiles.coexpressed_genes(wh).orderBy("partner_rank").collect():
        found.setdefault(r.ensembl_id, []).append((r.partner_id, r.correlation))
    for gene, own in known.items():
        every = []
        for partner, other in known.items():
            both = [(own[s], other[s]) for s in own.keys() & other.keys()]
            if partner != gene and len(both) >= 3 and (c := _pearson(both)) is not None:
                every.append((-c, partner))
        best = sorted(every)[:10]
        assert [c for _, c in found.get(gene, [])] == pytest.approx([-c for c, _ in best], abs=2e-9)
        assert all(a[0] == b[1] for a, b in zip(found.get(gene, []), best) if sum(abs(c - b[0]) < 3e-9 for c, _ in every) == 1)


def test_genes_are_not_copied_for_each_block_that_they_meet(spark, monkeypatch):
    monkeypatch.setattr(profiles, "BLOCK", 16)
    rows = [(g, 1, 0, f"s{s}", float(g * s % 7)) for g in range(100) for s in range(5)]
    genes = spark.createDataFrame([(g, f"E{g:02d}") for g in range(100)], "gene_id int, ensembl_id string")
    found = profiles.coexpressed_genes(Tables(gene_profiles=profiles.gene_profiles(_cells(spark, rows), genes)))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "FlatMapCoGroups" not in plan
    assert found.select("ensembl_id").distinct().count() > 16


def test_normal_scores(spark):
    cells = [(1, [0.5, 9.0, 9.0, 20.0]), (2, [0.6, 1.0, 1.0, 1.0]), (3, [0.7, 0.0, 0.0, 0.0]), (4, [0.05, 0.0, 0.1, 0.1])]
    rows = [(g, 1, 1, f"s{i}", v) for g, values in cells for i, v in enumerate(values)]
    rows += [(1, 1, 1, "s0", 0.1), (2, 2, 1, "s0", 3.0)]  # a repeated cell, and another tissue
    found = {(r.tissue_id, r.gene_id, r.sample_id): r.normal_score for r in profiles.normalise_expression(Tables(fact_expr=_cells(spark, rows))).collect()}
    assert {k[:2] for k in found} == {(1, 1), (1, 2), (1, 3), (2, 2)}
    score = lambda rank, m: NormalDist().inv_cdf((rank - 0.5) / m)
    assert [found[1, 1, f"s{i}"] for i in range(4)] == pytest.approx([score(1, 4), *[score(3, 4)] * 3])
    assert [found[1, 2, f"s{i}"] for i in range(4)] == pytest.approx([0, 0, 0, 0])
    assert found[2, 2, "s0"] == 0


def test_normal_scores_shuffle_no_sample_names(spark):
    rows = [(g, 1, 0, f"s{s}", float(g + s)) for g in range(5) for s in range(4)]
    found = profiles.normalise_expression(Tables(fact_expr=_cells(spark, rows)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    # Besides the short list of samples, values are shuffled by gene, by sample number, and by gene.
    of_values = [keys for keys in shuffles if "gene_id" in keys or "at#" in keys]
    assert len(of_values) == 3 and not any("sample_id" in keys for keys in of_values)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_marker_genes(spark, folder):
    cells = jobs.load_expression_matrix(spark, data_dir(folder)).toPandas()
    flat = cells.assign(gene_id=-1, rpkm=2.0)
    wh = Tables(fact_expr=_cells(spark, [*cells.itertuples(index=False, name=None), *flat.itertuples(index=False, name=None)]))
    found = {(r.gene_id, r.tissue_id): r for r in profiles.tissue_marker_genes(wh).collect()}
    expected, by_tissue = {}, {}
    for gene, rows in cells._append(flat).groupby("gene_id"):
        n, counts = len(rows), rows.rpkm.value_counts()
        ties = sum(int(t) ** 3 - int(t) for t in counts)
        for tissue, own in rows.groupby("tissue_id"):
            rest = rows[rows.tissue_id != tissue].rpkm.to_numpy()
            if len(rest):
                x, pairs = own.rpkm.to_numpy()[:, None], len(own) * len(rest)
                auc = ((x > rest).sum() + (x == rest).sum() / 2) / pairs
                variance = pairs / 12 * (n + 1 - ties / (n * (n - 1)))
                p = 1.0 if len(counts) == 1 else math.erfc(abs((auc - 0.5) * pairs / math.sqrt(variance)) / math.sqrt(2))
                expected[gene, tissue] = len(own), len(rest), auc, p
                by_tissue.setdefault(tissue, []).append(p)
    assert set(found) == set(expected) and expected
    for (gene, tissue), row in expected.items():
        r, every = found[gene, tissue], by_tissue[tissue]
        assert (r.n_in, r.n_out, r.auc, r.pvalue) == pytest.approx(row)
        q = min(p * len(every) / sum(o <= p + 1e-12 for o in every) for p in every if p >= row[3] - 1e-12)
        assert r.qvalue == pytest.approx(q) and r.direction == (None if r.qvalue > 0.05 else "higher" if row[2] > 0.5 else "lower")
