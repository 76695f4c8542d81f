"""Column expressions on small rows built here, odd cases included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from qtlforge.functions import (
    autosome_number,
    bare_chromosome,
    gene_key,
    prefixed_chromosome,
    source_name,
    tissue_key,
    tissue_stub,
    variant_columns,
)
from qtlforge.functions.scores import association_score, gene_midpoint, gene_node, passes_score


def test_variant_parsing(spark):
    ids = [
        ("16_53800954_T_TTAG_b37", (True, 16, 53800954, "T", "TTAG", None)),
        ("X_5_A_C_b37", (False, None, None, None, None, "chromosome")),
        ("1_5_A_C", (False, None, None, None, None, "field_count")),
        ("7_86e+06_A_C_b37", (False, None, None, None, None, "position")),
        ("7_2147483647_A_C_b37", (True, 7, 2147483647, "A", "C", None)),
        ("7_2147483648_A_C_b37", (False, None, None, None, None, "position")),
        ("07_5_A_C_b37", (False, None, None, None, None, "chromosome")),
        ("22_0001_G_GA_b37", (True, 22, 1, "G", "GA", None)),
        ("3__A_C_b37", (False, None, None, None, None, "position")),
        ("3_5_A_C_b37_x", (False, None, None, None, None, "field_count")),
    ]
    df = spark.createDataFrame([(i,) for i, _ in ids], "snp_id string")
    parsed = variant_columns(F.col("snp_id"))
    got = {
        r["snp_id"]: (r["valid"], r["chromosome"], r["build_37_pos"], r["A1"], r["A2"], r["reason"])
        for r in df.select("snp_id", *[c.alias(k) for k, c in parsed.items()]).collect()
    }
    assert got == dict(ids)


def test_ids_and_tissue_keys(spark):
    rows = [
        ("cohort_a/Brain_Cortex_Analysis_cis-eQTLs.txt", "ENSG00000000007.12"),
        ("cohort_b/Skin_Sun_Exposed_Lower_leg_Analysis_cis-eQTLs.txt", "ENSG00000000008"),
    ]
    df = spark.createDataFrame(rows, "file_path string, ensembl_id string")
    got = df.select(
        source_name(F.col("file_path")).alias("s"), tissue_key(F.col("file_path")).alias("k"),
        gene_key(F.col("ensembl_id")).alias("g"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("cohort_a", "Brain Cortex", "ENSG00000000007"),
        ("cohort_b", "Skin Sun Exposed", "ENSG00000000008"),
    ]
    stub = spark.createDataFrame([("Brain - Cortex",), ("Skin - Sun Exposed (Lower leg)",)], "smtsd string")
    assert [r[0] for r in stub.select(tissue_stub(F.col("smtsd"))).collect()] == ["Brain Cortex", "Skin Sun Exposed"]


def test_chromosome_forms(spark):
    labels = ["chr16", "16", "X", "chrX", "chr6_alt_hap2", "MT", "chr0", "23", "Chr7"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = {
        r[0]: (r[1], r[2], r[3])
        for r in df.select(
            "label", bare_chromosome(F.col("label")), prefixed_chromosome(F.col("label")), autosome_number(F.col("label"))
        ).collect()
    }
    assert got["chr16"] == ("16", "chr16", 16)
    assert got["16"] == ("16", "chr16", 16)
    assert got["chrX"] == ("X", "chrX", None)
    assert got["chr6_alt_hap2"] == ("6_alt_hap2", "chr6_alt_hap2", None)
    assert got["chr0"][2] is None and got["23"][2] is None
    assert got["Chr7"] == ("Chr7", "chrChr7", None)


def test_scores_and_midpoints(spark):
    df = spark.createDataFrame([(0.0,), (1e-4,), (1e-5,), (0.05,)], "p double")
    got = df.select("p", association_score(F.col("p")).alias("s"), passes_score(F.col("p"), 4).alias("ok")).collect()
    by_p = {r["p"]: (r["s"], r["ok"]) for r in got}
    assert by_p[0.0] == (20.0, True)
    assert by_p[1e-4][1] is False
    assert by_p[1e-5][1] is True
    assert math.isclose(by_p[0.05][0], -math.log10(0.05 + 1e-20))
    genes = spark.createDataFrame([(100, 201), (100, 200), (7, 7)], "s int, e int")
    mids = genes.select(gene_midpoint(F.col("s"), F.col("e")).alias("m")).select("m", gene_node(F.col("m"))).collect()
    assert [tuple(r) for r in mids] == [(150.5, 151), (150.0, 150), (7.0, 7)]
