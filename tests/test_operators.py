"""Operators checked against brute force on small random inputs built here."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from qtlforge.operators.numbering import number_rows
from qtlforge.operators.ranges import band_join, in_reach, interval_overlap_join, point_in_interval_join
from qtlforge.operators.stats import approx_quartiles, box_plot, kernel_density


def _points(rng, n):
    return [(i, rng.choice([1, 2]), rng.randint(0, 5_000_000)) for i in range(n)]


def _intervals(rng, n):
    out = []
    for i in range(n):
        start = rng.randint(0, 4_500_000)
        out.append((i, rng.choice([1, 2]), start, start + rng.choice([0, 1, 999_999, 1_000_000, 2_500_000])))
    return out


def test_point_in_interval_join_matches_brute_force(spark):
    rng = random.Random(7)
    pts, ivs = _points(rng, 400), _intervals(rng, 40)
    # Points placed exactly on interval ends.
    pts += [(1000 + k, c, e) for k, (_, c, s, e) in enumerate(ivs[:10])]
    pts += [(2000 + k, c, s) for k, (_, c, s, e) in enumerate(ivs[:10])]
    p = spark.createDataFrame(pts, "pid int, pc int, pos int")
    iv = spark.createDataFrame(ivs, "iid int, ic int, s int, e int")
    for strict in (False, True):
        got = Counter(
            tuple(r) for r in point_in_interval_join(p, iv, "pc", "pos", "ic", "s", "e", strict=strict)
            .select("pid", "iid").collect()
        )
        want = Counter(
            (pid, iid) for pid, pc, pos in pts for iid, ic, s, e in ivs
            if pc == ic and ((s < pos < e) if strict else (s <= pos <= e))
        )
        assert got == want


def test_band_join_matches_brute_force(spark):
    rng = random.Random(11)
    left = [(i, 1, rng.randint(0, 50_000)) for i in range(300)]
    right = [(j, 1, rng.randint(0, 50_000)) for j in range(300)] + [(900, 1, left[0][2] + 50), (901, 1, left[0][2] - 51)]
    l_df = spark.createDataFrame(left, "a int, lc int, lp int")
    r_df = spark.createDataFrame(right, "b int, rc int, rp int")
    got = Counter(tuple(r) for r in band_join(l_df, r_df, "lc", "lp", "rc", "rp", 50).select("a", "b").collect())
    want = Counter((a, b) for a, _, lp in left for b, _, rp in right if abs(lp - rp) <= 50)
    assert got == want


def test_rows_in_reach_of_a_point_are_all_kept(spark):
    rng = random.Random(12)
    far = 2_000_000_000  # beyond the last bin
    rows = [(i, rng.choice([1, 2]), rng.randint(0, 900_000)) for i in range(500)] + [(900, 1, far), (901, 1, None), (902, None, 5)]
    points = [(1, rng.randint(0, 900_000)) for _ in range(12)] + [(1, far + 30), (1, 249_999_990), (2, None), (1, 20)]
    r_df, p_df = spark.createDataFrame(rows, "a int, rc int, rp int"), spark.createDataFrame(points, "pc int, pp int")
    kept = Counter(r.a for r in in_reach(r_df, p_df, "rc", "rp", "pc", "pp", 50).collect())
    near = {i for i, c, at in rows if at is not None and any(c == pc and pp is not None and abs(at - pp) <= 50 for pc, pp in points)}
    assert near <= kept.keys() and max(kept.values()) == 1 and len(kept) < len(rows) / 2


def test_interval_overlap_join_gives_each_pair_once(spark):
    rng = random.Random(5)
    a, b = _intervals(rng, 60), _intervals(rng, 60)
    a_df = spark.createDataFrame(a, "x int, ac int, as_ int, ae int")
    b_df = spark.createDataFrame(b, "y int, bc int, bs int, be int")
    got = Counter(
        tuple(r) for r in interval_overlap_join(a_df, b_df, "ac", "as_", "ae", "bc", "bs", "be").select("x", "y").collect()
    )
    want = Counter((x, y) for x, ac, as_, ae in a for y, bc, bs, be in b if ac == bc and as_ <= be and ae >= bs)
    assert got == want


def test_number_rows_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k int, id int")
    got = {r["id"]: r["row_no"] for r in number_rows(df, ["k", "id"], ["g"], num_partitions=6).collect()}
    want = {
        r["id"]: r["rn"]
        for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("k", "id"))).collect()
    }
    assert got == want


def _interp(values, p):
    v = sorted(values)
    h = (len(v) - 1) * p
    lo = math.floor(h)
    return v[lo] + (h - lo) * (v[min(lo + 1, len(v) - 1)] - v[lo])


def test_box_plot_matches_definition(spark):
    rng = random.Random(9)
    groups = {"example": [1.0, 2.0, 3.0, 4.0, 100.0], "single": [5.0], "ties": [2.0] * 6 + [9.0]}
    groups["random"] = [rng.lognormvariate(0, 2) for _ in range(301)]
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    got = {r["g"]: r for r in box_plot(df, ["g"], "v").collect()}
    for g, vs in groups.items():
        q1, med, q3 = (_interp(vs, p) for p in (0.25, 0.5, 0.75))
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[g]
        assert r["n"] == len(vs)
        assert math.isclose(r["q1"], q1) and math.isclose(r["median"], med) and math.isclose(r["q3"], q3)
        assert r["lower_whisker"] == min(v for v in vs if v >= lo)
        assert r["upper_whisker"] == max(v for v in vs if v <= hi)
        assert r["n_outliers"] == sum(1 for v in vs if v < lo or v > hi)
    ex = got["example"]
    assert (ex["q1"], ex["median"], ex["q3"], ex["lower_whisker"], ex["upper_whisker"], ex["n_outliers"]) == (
        2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_approx_quartiles_rank_error(spark):
    rng = random.Random(13)
    groups = {"big": [rng.gauss(0, 1) for _ in range(5000)], "one": [3.5], "dups": [1.0] * 50 + [2.0] * 50}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    got = {r["g"]: r for r in approx_quartiles(df, ["g"], "v").collect()}
    for g, vs in groups.items():
        n = len(vs)
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            x = got[g][col]
            assert x in vs
            # Tied values share a range of ranks: some rank of x lies within
            # the error bound of p * n.
            below, at_or_below = sum(1 for v in vs if v < x), sum(1 for v in vs if v <= x)
            assert below - (0.01 * n + 1) <= p * n <= at_or_below + 0.01 * n + 1


def test_kernel_density_matches_brute_force(spark):
    rng = random.Random(17)
    groups = {"a": [rng.expovariate(1) for _ in range(40)], "same": [2.0, 2.0, 2.0], "one": [1.0]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, x double")
    got = {}
    for r in kernel_density(df, ["g"], "x", points=16).collect():
        got.setdefault(r["g"], {})[r["grid_index"]] = (r["x"], r["density"])
    assert set(got) == {"a", "same"}
    for g in ("a", "same"):
        xs = np.array(groups[g])
        n, sd = len(xs), xs.std(ddof=1)
        iqr = np.percentile(xs, 75) - np.percentile(xs, 25)
        h = 0.9 * min(sd, iqr / 1.34) * n ** -0.2
        h = h if h > 0 else (sd if sd > 0 else (abs(xs[0]) if xs[0] != 0 else 1.0))
        grid = np.linspace(xs.min(), xs.max(), 16)
        dens = np.exp(-0.5 * ((grid[:, None] - xs[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
        for k in range(16):
            gx, d = got[g][k + 1]
            assert math.isclose(gx, grid[k], rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(d, dens[k], rel_tol=1e-9)


def test_exact_quantiles_match_interpolation(spark):
    from qtlforge.operators.quantiles import exact_quantiles

    rng = random.Random(21)
    groups = {
        "hot": [float(rng.randint(0, 40)) for _ in range(3000)],
        "example": [1.0, 2.0, 3.0, 4.0, 100.0],
        "one": [7.0],
        "pair": [1.0, 2.0],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("hot", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    names = ["p0", "p25", "p50", "p75", "p100"]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, names).collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert got[g]["n"] == len(vs)
        for p, name in zip(probs, names):
            assert math.isclose(got[g][name], _interp(vs, p), rel_tol=1e-12, abs_tol=1e-12)


def test_extend_ids_keeps_existing_ids(spark):
    from qtlforge.operators.numbering import extend_ids

    existing = spark.createDataFrame([(1, "Brain", "Brain - Cortex"), (2, "Skin", "Skin - Leg")],
                                     "tissue_id tinyint, smts string, smtsd string")
    candidates = spark.createDataFrame(
        [("Skin", "Skin - Leg"), ("Adipose", "Adipose - Visceral"), ("Blood", "Whole Blood")], "smts string, smtsd string"
    )
    got = {(r.smts, r.smtsd): r.tissue_id for r in extend_ids(existing, candidates, ["smts", "smtsd"], "tissue_id",
                                                              ["smts", "smtsd"]).collect()}
    assert got == {("Brain", "Brain - Cortex"): 1, ("Skin", "Skin - Leg"): 2,
                   ("Adipose", "Adipose - Visceral"): 3, ("Blood", "Whole Blood"): 4}
