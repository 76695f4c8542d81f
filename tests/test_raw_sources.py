"""Raw delivery files (made up here) read into the table layouts."""

from __future__ import annotations

import os
import tempfile

from qtlforge.sources.raw import read_expression_matrices, read_gwas, read_sample_metadata, scan_qtl_directory


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_association_folder_scan(spark):
    root = tempfile.mkdtemp(prefix="raw-qtl-")
    head = "gene_id\tsnp\tbeta\tt-stat\tp-value\n"
    _write(f"{root}/cohort_a/Lung_Analysis_cis-eQTLs.txt", head + "ENSG1.2\t7_100_A_G_b37\t0.5\t2.0\t0.01\n"
           "ENSG1.2\t7_101_A_G_b37\t0.5\tNA\t0.2\n")
    _write(f"{root}/cohort_b/Brain_-_Cortex_Analysis_cis-eQTLs.txt", head + "ENSG2\t1_5_C_T_b37\t-1\t-3\t1e-9\n")
    _write(f"{root}/cohort_b/README.txt", "not an association file\n")
    rows = scan_qtl_directory(spark, root).collect()
    got = sorted((r.file_path, r.ensembl_id, r.snp_id, r.tstat, r.pvalue) for r in rows)
    assert got == [
        ("cohort_a/Lung_Analysis_cis-eQTLs.txt", "ENSG1.2", "7_100_A_G_b37", 2.0, 0.01),
        ("cohort_a/Lung_Analysis_cis-eQTLs.txt", "ENSG1.2", "7_101_A_G_b37", None, 0.2),
        ("cohort_b/Brain_-_Cortex_Analysis_cis-eQTLs.txt", "ENSG2", "1_5_C_T_b37", -3.0, 1e-9),
    ]
    assert all(r.delivered_at is not None for r in rows)


def test_matrix_lines_numbered_in_file_order_across_splits(spark):
    root = tempfile.mkdtemp(prefix="raw-gct-")
    body = ["#1.2", "300\t2", "Name\tDescription\tS1\tS2"]
    body += [f"ENSG{i:05d}.1\tG{i}\t{i}.5\t{i * 2}" for i in range(300)]
    _write(f"{root}/cohort_a/expression_rpkm.gct", "\n".join(body) + "\n")
    _write(f"{root}/cohort_b/expression_rpkm.gct", "\n".join(body[:5]) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        rows = read_expression_matrices(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file: dict[str, dict[int, str]] = {}
    for r in rows:
        by_file.setdefault(r.file_path, {})[r.line_no] = r.line
    assert by_file["cohort_a/expression_rpkm.gct"] == {k + 1: line for k, line in enumerate(body)}
    assert by_file["cohort_b/expression_rpkm.gct"] == {k + 1: line for k, line in enumerate(body[:5])}


def test_sample_sheet_and_gwas_uploads(spark):
    root = tempfile.mkdtemp(prefix="raw-meta-")
    _write(f"{root}/SampleAttributes.txt", "SAMPID\tSMATSSCR\tSMTS\tSMTSD\tSMRIN\n"
           "S1\t2\tBrain\tBrain - Cortex\t7.5\nS2\tx\tSkin\tSkin - Sun Exposed (Lower leg) \t\n")
    sheet = {r.SAMPID: r for r in read_sample_metadata(spark, f"{root}/SampleAttributes.txt").collect()}
    assert sheet["S1"].SMATSSCR == 2 and sheet["S1"].SMRIN == 7.5 and sheet["S1"].SMCENTER is None
    assert sheet["S2"].SMATSSCR is None and sheet["S2"].SMTSD == "Skin - Sun Exposed (Lower leg) "
    _write(f"{root}/gwas_a.csv", "CHR,POS,P\n7,41250001,1e-12\nchr7,41250002,bad\n")
    _write(f"{root}/gwas_b.txt", "SNP p\nrs123 0.5\nrs9 0\n")
    a = read_gwas(spark, f"{root}/gwas_a.csv", "a").collect()
    b = read_gwas(spark, f"{root}/gwas_b.txt", "b").collect()
    assert [(r.study, r.snp, r.chr, r.pos, r.p) for r in a] == [
        ("a", None, "7", 41250001, 1e-12), ("a", None, "chr7", 41250002, None)]
    assert [(r.study, r.snp, r.chr, r.pos, r.p) for r in b] == [("b", "rs123", None, None, 0.5), ("b", "rs9", None, None, 0.0)]


def test_staged_delivery_feeds_the_jobs(spark):
    from qtlforge import jobs, schemas
    from qtlforge.sources.raw import stage_delivery

    root = tempfile.mkdtemp(prefix="raw-delivery-")
    head = "gene_id\tsnp\tbeta\tt-stat\tp-value\n"
    _write(f"{root}/cohort_a/Lung_Analysis_cis-eQTLs.txt", head + "ENSG1.2\t7_100_A_G_b37\t0.5\t2.0\t0.01\n")
    _write(f"{root}/cohort_a/expression_rpkm.gct", "#1.2\n1\t1\nName\tDescription\tS1\nENSG1.2\tGENE1\t3.5\n")
    _write(f"{root}/meta/SampleAttributes.txt", "SAMPID\tSMTS\tSMTSD\nS1\tLung\tLung\n")
    out = tempfile.mkdtemp(prefix="staged-")
    stage_delivery(spark, f"{root}/cohort_a", out, sample_sheet=f"{root}/meta/SampleAttributes.txt")
    spark.createDataFrame([], schemas.TISSUE_FIXES).write.parquet(f"{out}/tissue_fixes.parquet")
    inventory = jobs.qtl_file_inventory(spark, out).collect()
    assert [(r.file_path, r.n_rows, r.tissue_key, r.n_matches, r.tissue_id, r.is_latest) for r in inventory] == [
        ("cohort_a/Lung_Analysis_cis-eQTLs.txt", 1, "Lung", 1, 1, True)
    ]
    lines = sorted((r.line_no, r.line) for r in spark.read.parquet(f"{out}/gct_lines.parquet").collect())
    assert [n for n, _ in lines] == [1, 2, 3, 4] and lines[2][1] == "Name\tDescription\tS1"


def test_nested_folders_keep_cohorts_apart(spark):
    root = tempfile.mkdtemp(prefix="raw-nested-")
    head = "gene_id\tsnp\tbeta\tt-stat\tp-value\n"
    for cohort, n in (("cohort_a", 1), ("cohort_b", 2)):
        _write(f"{root}/{cohort}/files/Lung_Analysis_cis-eQTLs.txt", head + f"ENSG{n}\t7_100_A_G_b37\t0.5\t2.0\t0.01\n")
        _write(f"{root}/{cohort}/files/rpkm.gct", f"#1.2\n1\t1\nName\tDescription\tS{n}\nENSG{n}\tG\t{n}\n")
    rows = sorted((r.file_path, r.ensembl_id) for r in scan_qtl_directory(spark, root).collect())
    assert rows == [(f"cohort_{c}/files/Lung_Analysis_cis-eQTLs.txt", f"ENSG{n}") for c, n in (("a", 1), ("b", 2))]
    lines = sorted((r.file_path, r.line_no) for r in read_expression_matrices(spark, f"file://{root}").collect())
    assert lines == [(f"cohort_{c}/files/rpkm.gct", n) for c in "ab" for n in (1, 2, 3, 4)]


def test_short_lines_and_odd_numbers_give_null_cells(spark):
    from qtlforge.plans.expression import unpivot_expression

    # Made-up cells: a cast alone would read some of these as numbers.
    line = "\t".join(["ENSG1", "G", "1.5", "NaN", "1.5d", "0x1p3", " 2e1 "])
    genes = spark.createDataFrame([("c/m.gct", "ENSG1", "G", line)], "file_path string, name string, description string, line string")
    samples = spark.createDataFrame([("c/m.gct", i, f"S{i}") for i in range(2, 9)], "file_path string, sample_pos int, sample_id string")
    got = {r.sample_id: r.rpkm for r in unpivot_expression(genes, samples).collect()}
    assert got == {"S2": 1.5, "S3": None, "S4": None, "S5": None, "S6": 20.0, "S7": None, "S8": None}


def test_changed_inputs_are_noticed_on_any_file_system(spark):
    from qtlforge import jobs, schemas

    root = tempfile.mkdtemp(prefix="raw-changed-")
    spark.createDataFrame([], schemas.TISSUE_FIXES).write.parquet(f"{root}/tissue_fixes.parquet")
    seen = []
    for label in ("Lung", "Brain"):
        sheet = spark.createDataFrame([("S1", label, label)], "SAMPID string, SMTS string, SMTSD string")
        sheet.write.mode("overwrite").parquet(f"{root}/sample_attributes.parquet")
        seen.append([r.smts for r in jobs.build_dim_tissue(spark, f"file://{root}").collect()])
    assert seen == [["Lung"], ["Brain"]]
