"""Incremental expression load.

Matrix lines stream in, in any order and batching.  A matrix's header line
names its sample columns; when it arrives, each of its (source, sample)
pairs not yet claimed by an earlier matrix is claimed by it and resolved to
a tissue once (the claim records the resolution, failed ones included).
Gene lines are turned into cells as soon as their matrix's header is known;
lines that arrive before their header wait in a pending table and are
processed in the batch that brings the header.  Cells go only to claimed,
resolved sample columns, so a pair already loaded is never loaded again.

Every output of batch ``B`` is written under ``batch_id=B`` and replaced if
the batch is replayed; the checkpoint records the consumed offsets.  The
small state tables (headers, claims, waiting lines) are written whole by
every batch, so a batch reads only the previous batch's folder.  A stop
and restart therefore neither loses nor duplicates cells, and after all
lines have arrived the fact equals the batch load's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from qtlforge import schemas
from qtlforge.sources.tables import read_stream
from qtlforge.plans import dimensions as dims
from qtlforge.plans import expression as expr
from qtlforge.streaming.batch_tables import BatchTables

S, I, L, B = schemas.S, schemas.I, schemas.L, schemas.B

HEADERS = schemas._schema(("file_path", S), ("source_name", S), ("header_line_no", L))
PENDING = schemas.GCT_LINES
CLAIMS = schemas._schema(
    ("file_path", S), ("source_name", S), ("sample_pos", I), ("sample_id", S), ("tissue_id", B), ("status", S),
    ("source_id", B),
)
# One row per finished batch, written last.
COMMITS = schemas._schema(("n_new_matrices", L),)
TABLES = {"headers": HEADERS, "pending": PENDING, "claims": CLAIMS, "fact": schemas.FACT_EXPR, "commits": COMMITS}


def _tables(spark: SparkSession, out_root: str) -> BatchTables:
    return BatchTables(spark, out_root, TABLES)


def load_batch(
    tables: BatchTables,
    lines: DataFrame,
    batch_id: int,
    sample_labels: DataFrame,
    dim_tissue: DataFrame,
    dim_gene: DataFrame,
    dim_data_source: DataFrame,
) -> None:
    """Apply one batch of matrix lines: headers, claims, pending lines, cells."""
    lines = lines.select(*schemas.GCT_LINES.fieldNames()).persist()
    try:
        # Headers, claims and waiting lines are small tables that every batch
        # writes whole; micro-batch ids are consecutive, so the state before
        # this batch is the folder of batch_id - 1 (the empty -1 before batch 0).
        previous = batch_id - 1
        known = tables.batch("headers", previous)
        new_headers = dims.matrix_headers(lines).join(known, "file_path", "left_anti").persist()
        all_headers = known.unionByName(new_headers)

        # Lines whose matrix header is still unknown wait for it.
        pending = tables.batch("pending", previous)
        released = pending.join(new_headers.select("file_path"), "file_path", "left_semi")
        waiting = lines.join(all_headers.select("file_path"), "file_path", "left_anti")
        still = pending.join(new_headers.select("file_path"), "file_path", "left_anti")
        ready = lines.join(all_headers.select("file_path"), "file_path", "left_semi").unionByName(released)

        # New matrices claim the pairs that no earlier matrix claimed.
        samples = dims.matrix_samples(lines, new_headers)
        earlier = tables.batch("claims", previous)
        claimed = earlier.select("source_name", "sample_id").distinct()
        fresh = samples.join(claimed, ["source_name", "sample_id"], "left_anti")
        owner = fresh.groupBy("source_name", "sample_id").agg(F.min("file_path").alias("file_path"))
        fresh = fresh.join(owner, ["source_name", "sample_id", "file_path"], "left_semi")
        resolution = expr.sample_tissue_map(fresh, sample_labels, dim_tissue)
        sources = dim_data_source.select("source_name", "source_id")
        claims = (
            fresh.join(resolution, ["source_name", "sample_id"], "left")
            .join(F.broadcast(sources), "source_name", "left")
            .select(*CLAIMS.fieldNames())
        )
        all_claims = earlier.unionByName(claims).persist()

        # Cells of the ready gene lines for every resolved claim so far.
        resolved = all_claims.where(F.col("status") == expr.STATUS_OK).select(
            "file_path", "sample_pos", "sample_id", "tissue_id", "source_id"
        )
        gene_lines = dims.matrix_gene_lines(ready, all_headers)
        cells = expr.expression_cells(expr.matched_gene_lines(gene_lines, dim_gene), resolved)
        tables.write("fact", batch_id, cells.sortWithinPartitions("gene_id", "tissue_id"))
        tables.write("pending", batch_id, still.unionByName(waiting))
        tables.write("claims", batch_id, all_claims)
        tables.write("headers", batch_id, all_headers)
        tables.write("commits", batch_id, new_headers.agg(F.count(F.lit(1)).alias("n_new_matrices")))
        all_claims.unpersist()
        new_headers.unpersist()
    finally:
        lines.unpersist()


def start_expression_stream(
    spark: SparkSession,
    matrix_lines: str,
    sample_labels: DataFrame,
    dim_tissue: DataFrame,
    dim_gene: DataFrame,
    dim_data_source: DataFrame,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental load over the Parquet folder (or file)
    ``matrix_lines`` holding matrix lines (the ``gct_lines`` layout)."""
    tables = _tables(spark, out_root)
    tables.create()
    lines = read_stream(spark, matrix_lines, schemas.GCT_LINES, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_batch(tables, batch, batch_id, sample_labels, dim_tissue, dim_gene, dim_data_source)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _finished(tables: BatchTables, table: str) -> DataFrame:
    """Rows of the finished batches."""
    done = tables.read("commits").select("batch_id")
    return tables.read(table).join(done, "batch_id", "left_semi").drop("batch_id")


def current_fact_expr(spark: SparkSession, out_root: str) -> DataFrame:
    """fact_expr as of the last finished batch."""
    return _finished(_tables(spark, out_root), "fact")


def failed_samples(spark: SparkSession, out_root: str) -> DataFrame:
    """Claimed (source, sample) pairs that did not resolve to a tissue, with the reason."""
    tables = _tables(spark, out_root)
    done = tables.read("commits").agg(F.max("batch_id")).collect()[0][0]
    claims = tables.batch("claims", done if done is not None else -1)
    return claims.where(F.col("status") != expr.STATUS_OK).select("source_name", "sample_id", "status").distinct()
