"""Running lead SNPs of GWAS uploads.

GWAS rows stream in as files land in an upload folder.  Each row is placed
(its own chromosome and position, or its rsID's placements), matched to the
search regions it falls in, and folded into a per-(study, region) state: the
smallest (p, pos, snp) and the row count.  The state lives in the stream's
checkpoint, so a stop and restart neither loses nor recounts rows; the
minimum is order-independent, so any arrival order and batching gives the
batch result of ``region_lead_snps``.  The state holds one row per (study,
region), so its size does not grow with the number of uploaded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from qtlforge import schemas
from qtlforge.sources.tables import read_stream
from qtlforge.plans.gwas import locate_gwas_snps, region_lead_snps
from qtlforge.streaming.batch_tables import BatchTables

LEADS_SCHEMA = schemas._schema(
    ("study", schemas.S), ("region", schemas.L), ("lead_snp", schemas.S), ("lead_pos", schemas.I),
    ("lead_p", schemas.D), ("n_snps", schemas.L),
)


def start_gwas_lead_stream(
    spark: SparkSession,
    uploads: str,
    snp_positions: DataFrame,
    search_regions: DataFrame,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the Parquet upload folder (or file) ``uploads``.

    Every batch writes the whole current lead table to ``<out_root>/leads``
    (one folder per batch); :func:`current_leads` reads the latest one.
    """
    rows = read_stream(spark, uploads, schemas.GWAS_STATS, max_files_per_trigger)
    leads = region_lead_snps(locate_gwas_snps(rows, snp_positions), search_regions)
    tables = BatchTables(spark, out_root, {"leads": LEADS_SCHEMA})
    tables.create()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A shuffle of the few leads; coalesced, one task would hold the state of all partitions.
        tables.write("leads", batch_id, batch.repartition(1))

    writer = (
        leads.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_leads(spark: SparkSession, out_root: str) -> DataFrame:
    """The lead table as of the last finished batch."""
    return BatchTables(spark, out_root, {"leads": LEADS_SCHEMA}).latest_snapshot("leads")
