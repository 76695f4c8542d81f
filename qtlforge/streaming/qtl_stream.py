"""Incremental association load.

Association rows stream in as delivery files land.  Every micro-batch runs
the batch load's rules on its rows (tissue from the file name, p < 0.1,
variant parsing, gene join) and decides, per (source, tissue) slice, which
delivery is current: the latest ``delivered_at`` seen so far.  Rows of the
current delivery are written under a folder of that slice and delivery; the
slice manifest (one small row per slice, rewritten whole each batch) names
the current delivery of every slice.  The fact is the written rows of the
deliveries the manifest names, so a newer delivery replaces its slice
whole, an older one arriving late changes nothing, and rows of one delivery
split over several batches all count.

Every output of batch ``B`` is written under ``batch_id=B`` and replaced if
the batch is replayed after a failure, and the stream's checkpoint records
the consumed offsets, so a stop and restart neither loses nor duplicates
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from qtlforge import schemas
from qtlforge.sources.tables import read_stream
from qtlforge.plans import qtl_load
from qtlforge.streaming.batch_tables import BatchTables

S, D, I, L, B, TS = schemas.S, schemas.D, schemas.I, schemas.L, schemas.B, schemas.TS

# A slice is one (source, tissue); both ids are tinyint, so the manifest and
# any per-slice table hold at most 256 * 256 rows and are safe to broadcast.
SLICE_KEYS = ("source_id", "tissue_id")
MANIFEST = schemas._schema(("source_id", B), ("tissue_id", B), ("delivered_at", TS))
SLICE_ROWS = schemas._schema(*[(f.name, f.dataType) for f in schemas.FACT_QTL.fields], ("delivered_us", L))
REJECTS = schemas._schema(
    ("file_path", S), ("delivered_at", TS), ("ensembl_id", S), ("snp_id", S), ("pvalue", D), ("reason", S),
    ("source_id", B), ("tissue_id", B),
)
TABLES = {"manifest": MANIFEST, "slices": SLICE_ROWS, "rejects": REJECTS}
# Slice rows are foldered by slice and delivery, so that reading the current
# deliveries prunes every other folder; inside, files are sorted by
# chromosome and position, so row-group statistics skip by locus.
FOLDERS = {"slices": ("source_id", "tissue_id", "delivered_us", "batch_id")}


def _tables(spark: SparkSession, out_root: str) -> BatchTables:
    return BatchTables(spark, out_root, TABLES, FOLDERS)


def batch_inventory(rows: DataFrame, dim_tissue: DataFrame, dim_data_source: DataFrame, manifest: DataFrame) -> DataFrame:
    """Deliveries of one batch with their tissue, source and whether they are
    the current delivery of their slice given the manifest so far."""
    deliveries = qtl_load.qtl_deliveries(rows).select("file_path", "delivered_at").distinct()
    matched = qtl_load.file_tissues(deliveries.select("file_path").distinct(), dim_tissue)
    sources = dim_data_source.select("source_id", "source_name")
    inv = (
        deliveries.join(matched, "file_path", "inner")
        .withColumn("source_name", qtl_load.source_name(F.col("file_path")))
        .join(F.broadcast(sources), "source_name", "left")
    )
    seen = manifest.select(*SLICE_KEYS, F.col("delivered_at").alias("_current"))
    # A cohort missing from the (fixed) source dimension has no slice: its
    # rows are refused as 'no_source' instead of loaded.
    newest = inv.where(F.col("tissue_id").isNotNull() & F.col("source_id").isNotNull()).groupBy(*SLICE_KEYS).agg(F.max("delivered_at").alias("_newest"))
    latest = newest.join(seen, list(SLICE_KEYS), "left").select(
        *SLICE_KEYS, F.greatest("_newest", "_current").alias("_latest")
    )
    return inv.join(latest, list(SLICE_KEYS), "left").select(
        "file_path", "delivered_at", "n_matches", "tissue_id", "source_id",
        F.when(F.col("tissue_id").isNotNull() & F.col("source_id").isNotNull(), F.col("delivered_at") == F.col("_latest"))
        .alias("is_latest"),
    )


def next_manifest(manifest: DataFrame, inventory: DataFrame) -> DataFrame:
    """The manifest after a batch: every slice's latest delivery so far."""
    current = inventory.where(F.col("is_latest")).select(*SLICE_KEYS, "delivered_at")
    return manifest.unionByName(current).groupBy(*SLICE_KEYS).agg(F.max("delivered_at").alias("delivered_at"))


def load_batch(
    tables: BatchTables,
    rows: DataFrame,
    batch_id: int,
    dim_tissue: DataFrame,
    dim_gene: DataFrame,
    dim_data_source: DataFrame,
) -> None:
    """Apply one batch of association rows to the slices and the manifest."""
    # Micro-batch ids are consecutive and every batch writes the whole
    # manifest, so the previous one is batch_id - 1 (the empty first folder,
    # -1, before batch 0).
    manifest = tables.batch("manifest", batch_id - 1)
    rows = rows.persist()
    try:
        inv = batch_inventory(rows, dim_tissue, dim_data_source, manifest).persist()
        fact = qtl_load.load_qtl(rows, inv, dim_gene)
        current = inv.where(F.col("is_latest")).select(*SLICE_KEYS, "delivered_at").distinct()
        slice_rows = fact.join(F.broadcast(current), list(SLICE_KEYS), "inner").withColumn(
            "delivered_us", F.unix_micros("delivered_at")
        )
        tables.write("slices", batch_id, qtl_load_layout(slice_rows))
        rejects = qtl_load.qtl_load_rejects(rows, inv.where(F.col("source_id").isNotNull())).join(
            inv.select("file_path", "delivered_at", "source_id", "tissue_id"), ["file_path", "delivered_at"], "left"
        )
        unknown = inv.where(F.col("source_id").isNull()).select("file_path", "delivered_at")
        no_source = (
            rows.join(unknown, ["file_path", "delivered_at"], "left_semi")
            .where(F.col("pvalue") < F.lit(qtl_load.LOAD_MAX_P))
            .select(
                "file_path", "delivered_at", "ensembl_id", "snp_id", "pvalue", F.lit("no_source").alias("reason"),
                F.lit(None).cast("tinyint").alias("source_id"), F.lit(None).cast("tinyint").alias("tissue_id"),
            )
        )
        tables.write("rejects", batch_id, rejects.unionByName(no_source))
        # The manifest goes last: it is what makes the batch's rows visible.
        tables.write("manifest", batch_id, next_manifest(manifest, inv).coalesce(1))
        inv.unpersist()
    finally:
        rows.unpersist()


def qtl_load_layout(rows: DataFrame) -> DataFrame:
    """Cluster rows by the folders they go to, sorted by locus in each file."""
    keys = ["source_id", "tissue_id", "delivered_us", "chromosome", "build_37_pos"]
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys, "gene_id")


def start_qtl_stream(
    spark: SparkSession,
    deliveries: str,
    dim_tissue: DataFrame,
    dim_gene: DataFrame,
    dim_data_source: DataFrame,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental load over the Parquet folder (or file)
    ``deliveries`` holding association rows (the ``qtl_raw`` layout)."""
    tables = _tables(spark, out_root)
    tables.create()
    rows = read_stream(spark, deliveries, schemas.QTL_RAW, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_batch(tables, batch, batch_id, dim_tissue, dim_gene, dim_data_source)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_fact_qtl(spark: SparkSession, out_root: str) -> DataFrame:
    """fact_qtl as of the last finished batch: the rows of every slice's
    current delivery.  The manifest join prunes the other folders."""
    tables = _tables(spark, out_root)
    manifest = tables.latest_snapshot("manifest").withColumn("delivered_us", F.unix_micros("delivered_at"))
    rows = tables.read("slices").drop("batch_id")
    keys = ["source_id", "tissue_id", "delivered_us"]
    return rows.join(F.broadcast(manifest.select(*keys)), keys, "left_semi").select(*schemas.FACT_QTL.fieldNames())


def current_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    """Refused rows as of the last finished batch: rows of files with no
    single tissue or an unknown cohort, and bad rows of every slice's current
    delivery."""
    tables = _tables(spark, out_root)
    manifest = tables.latest_snapshot("manifest")
    rejects = tables.read("rejects").drop("batch_id")
    unresolved = rejects.where(F.col("tissue_id").isNull())
    current = rejects.join(F.broadcast(manifest), [*SLICE_KEYS, "delivered_at"], "left_semi")
    return unresolved.unionByName(current).select("file_path", "delivered_at", "ensembl_id", "snp_id", "pvalue", "reason")
