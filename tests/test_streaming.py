"""Streams fed in several files and restarted from their checkpoint end
equal to the batch jobs over the whole table.

The input files are cut from the odd test tables: rows shuffled, one
association delivery arriving after a newer one of the same file, and
matrix gene lines arriving before their header line.
"""

from __future__ import annotations

import os
import random
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from qtlforge import jobs
from qtlforge.plans.warehouse import warehouse_for
from qtlforge.streaming.batch_tables import BatchTables
from qtlforge.streaming.expression_stream import current_fact_expr, start_expression_stream
from qtlforge.streaming.gwas_leads import current_leads, start_gwas_lead_stream
from qtlforge.streaming.qtl_stream import current_fact_qtl, current_rejects, start_qtl_stream

from conftest import data_dir
from frames import assert_same_rows

FOLDER = data_dir("odd")


def _land(folder: str, parts: list[pa.Table], first: int) -> None:
    """Write each part as one Parquet file, with increasing modification times."""
    base = time.time()
    for k, part in enumerate(parts):
        path = os.path.join(folder, f"part-{first + k:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (base + k, base + k))


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def _scratch() -> tuple[str, str, str]:
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    return landing, os.path.join(root, "out"), os.path.join(root, "checkpoint")


def _table(name: str) -> pa.Table:
    return pq.read_table(os.path.join(FOLDER, f"{name}.parquet"))


def test_gwas_leads_survive_restart(spark):
    rows = _table("gwas_stats")
    order = list(range(rows.num_rows))
    random.Random(1).shuffle(order)
    parts = [rows.take(order[k::4]) for k in range(4)]
    landing, out, checkpoint = _scratch()
    wh = warehouse_for(spark, FOLDER)

    def run():
        _run(start_gwas_lead_stream(spark, landing, wh.inputs.snp_positions, wh.inputs.search_regions, out, checkpoint,
                                    max_files_per_trigger=1))

    _land(landing, parts[:2], 0)
    run()
    run()  # a restart with nothing new changes nothing
    _land(landing, parts[2:], 2)
    run()
    assert_same_rows(current_leads(spark, out).toPandas(), jobs.region_lead_snps(spark, FOLDER).toPandas())


def test_gwas_leads_update_each_part_of_the_state_in_its_own_task(spark, monkeypatch):
    landing, out, checkpoint = _scratch()
    _land(landing, [_table("gwas_stats")], 0)
    wh, plans, write = warehouse_for(spark, FOLDER), [], BatchTables.write

    def noted(self, table, batch_id, rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        write(self, table, batch_id, rows)

    monkeypatch.setattr(BatchTables, "write", noted)
    _run(start_gwas_lead_stream(spark, landing, wh.inputs.snp_positions, wh.inputs.search_regions, out, checkpoint))
    # Without a shuffle, the one task that writes the leads would also hold the whole state.
    assert plans and all("Repartition 1, true" in plan for plan in plans)


def test_qtl_stream_replaces_slices_and_survives_restart(spark):
    rows = _table("qtl_raw")
    keys = rows.select(["file_path", "delivered_at"]).to_pylist()
    deliveries = sorted({(k["file_path"], k["delivered_at"]) for k in keys}, key=lambda d: (d[1], d[0]))
    by_file: dict[str, list] = {}
    for d in deliveries:
        by_file.setdefault(d[0], []).append(d)
    redelivered = [ds for ds in by_file.values() if len(ds) > 1]
    order = list(deliveries)
    if redelivered:
        # The older delivery of a redelivered file lands after the newer one.
        older, newer = redelivered[0][0], redelivered[0][-1]
        order.remove(older)
        order.insert(order.index(newer) + 1, older)

    def rows_of(d):
        mask = pc.and_(pc.equal(rows["file_path"], d[0]), pc.equal(rows["delivered_at"], d[1]))
        return rows.filter(mask)

    parts = [rows_of(d) for d in order]
    # One delivery split over two files.
    big = max(range(len(parts)), key=lambda k: parts[k].num_rows)
    half = parts[big].num_rows // 2
    parts[big:big + 1] = [parts[big].slice(0, half), parts[big].slice(half)]

    landing, out, checkpoint = _scratch()
    wh = warehouse_for(spark, FOLDER)

    def run():
        _run(start_qtl_stream(spark, landing, wh.table("dim_tissue"), wh.table("dim_gene"), wh.table("dim_data_source"),
                              out, checkpoint, max_files_per_trigger=3))

    cut = len(parts) // 2
    _land(landing, parts[:cut], 0)
    run()
    _land(landing, parts[cut:], cut)
    run()
    run()
    assert_same_rows(current_fact_qtl(spark, out).toPandas(), jobs.load_qtl_files(spark, FOLDER).toPandas())
    assert_same_rows(current_rejects(spark, out).toPandas(), jobs.qtl_load_rejects(spark, FOLDER).toPandas())


def test_expression_stream_waits_for_headers_and_survives_restart(spark):
    lines = _table("gct_lines")
    is_gene_line = pc.greater(lines["line_no"], 3)
    genes, head = lines.filter(is_gene_line), lines.filter(pc.invert(is_gene_line))
    half = genes.num_rows // 2
    # Half of the gene lines land before any header, the rest after it.
    parts = [genes.slice(0, half), head, genes.slice(half)]
    landing, out, checkpoint = _scratch()
    wh = warehouse_for(spark, FOLDER)

    def run():
        _run(start_expression_stream(spark, landing, wh.sample_labels(), wh.table("dim_tissue"), wh.table("dim_gene"),
                                     wh.table("dim_data_source"), out, checkpoint, max_files_per_trigger=1))

    _land(landing, parts[:1], 0)
    run()
    assert current_fact_expr(spark, out).count() == 0
    _land(landing, parts[1:], 1)
    run()
    run()
    assert_same_rows(current_fact_expr(spark, out).toPandas(), jobs.load_expression_matrix(spark, FOLDER).toPandas())


def test_qtl_stream_refuses_rows_of_an_unknown_cohort(spark):
    rows = _table("qtl_raw")
    first = rows.slice(0, 1).to_pylist()[0]
    one = rows.filter(pc.and_(pc.equal(rows["file_path"], first["file_path"]),
                              pc.equal(rows["delivered_at"], first["delivered_at"])))
    # The same file as if delivered by a cohort that the source dimension does not know.
    renamed = one.set_column(
        0, "file_path", pa.array(["zz_unknown/" + p.split("/", 1)[1] for p in one["file_path"].to_pylist()])
    )
    landing, out, checkpoint = _scratch()
    wh = warehouse_for(spark, FOLDER)
    _land(landing, [rows, renamed], 0)
    _run(start_qtl_stream(spark, landing, wh.table("dim_tissue"), wh.table("dim_gene"), wh.table("dim_data_source"),
                          out, checkpoint, max_files_per_trigger=1))
    assert_same_rows(current_fact_qtl(spark, out).toPandas(), jobs.load_qtl_files(spark, FOLDER).toPandas())
    refused = current_rejects(spark, out)
    unknown = refused.where("reason = 'no_source'").toPandas()
    expected = sum(1 for p in renamed["pvalue"].to_pylist() if p is not None and p < 0.1)
    assert len(unknown) == expected and all(p.startswith("zz_unknown/") for p in unknown["file_path"])
    known = refused.where("reason <> 'no_source'").toPandas()
    assert_same_rows(known, jobs.qtl_load_rejects(spark, FOLDER).toPandas())
