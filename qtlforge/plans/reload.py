"""Loads that repeat a part of an earlier one.

Expression: a first pass without tissue fixes, then a retry of only the samples that
failed, now with the fixes as explicit mappings.  Associations: only the tissues that were
delivered again, or only those of files that need a tissue named by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qtlforge import schemas
from qtlforge.plans import expression as expr, qtl_load
from qtlforge.plans.warehouse import Warehouse


def reload_failed_samples(wh: Warehouse) -> DataFrame:
    """Run both passes and return fact_expr after them.

    Pass 1 resolves samples without fixes and records its failures.  Pass 2
    resolves only those (source, sample) pairs with the fixes and appends the
    ones not already loaded.  Samples still failing are written as a report
    (``failed_samples_after_reload``).
    """
    matched = wh.matched_gene_lines()
    first_map = wh.table("sample_tissue_map_unfixed")
    first = expr.expression_cells(matched, wh.resolved_samples(first_map))
    loaded = wh.publish("fact_expr_two_pass", first)
    failed = wh.publish(
        "failed_samples_first_pass",
        first_map.where(F.col("status") != expr.STATUS_OK).select("source_name", "sample_id", "status"),
    )
    retry_samples = wh.table("matrix_samples").join(failed.select("source_name", "sample_id"), ["source_name", "sample_id"], "left_semi")
    second_map = expr.sample_tissue_map(retry_samples, wh.sample_labels(apply_fixes=True), wh.table("dim_tissue"))
    seen = loaded.select("source_id", "sample_id").distinct()
    unseen = wh.resolved_samples(second_map).join(seen, ["source_id", "sample_id"], "left_anti")
    wh.append("fact_expr_two_pass", expr.expression_cells(matched, unseen))
    wh.publish("failed_samples_after_reload", second_map.where(F.col("status") != expr.STATUS_OK))
    return wh.table("fact_expr_two_pass")


FILE = ["file_path", "delivered_at"]
SLICE = ["source_id", "tissue_id"]


def slice_changes(before: DataFrame, after: DataFrame, slices: DataFrame) -> DataFrame:
    """Per slice and chromosome, how many association rows a reload kept, removed and added.

    Rows are compared in all columns (nulls equal each other), repeated ones as often as
    they come."""
    sides = before.withColumn("_after", F.lit(0)).unionByName(after.withColumn("_after", F.lit(1)))
    rows = sides.join(F.broadcast(slices.select(*SLICE).distinct()), SLICE, "left_semi")  # slices are tinyint pairs
    alike = rows.groupBy(*before.columns).agg(F.count_if(F.col("_after") == 0).alias("_a"), F.count_if(F.col("_after") == 1).alias("_b"))
    counts = alike.groupBy(*SLICE, "chromosome").agg(
        F.sum("_a").alias("rows_before"), F.sum("_b").alias("rows_after"), F.sum(F.least("_a", "_b")).alias("rows_kept")
    )
    return counts.withColumns({"rows_removed": F.col("rows_before") - F.col("rows_kept"), "rows_added": F.col("rows_after") - F.col("rows_kept")})


def reload_redelivered_tissues(wh: Warehouse) -> DataFrame:
    """Load every tissue as first delivered, then only those that came again, and report the changes.

    The second load writes no other slice, and leaves the fact as one load of all latest
    deliveries would."""
    raw, files = wh.inputs.qtl_raw, qtl_load.with_source_ids(wh.table("qtl_file_inventory"), wh.table("dim_data_source"))
    first = F.min("delivered_at").over(Window.partitionBy("source_name", "tissue_id"))
    files = files.withColumn("_first", F.col("delivered_at") == first)
    again = files.where(F.col("is_latest") & ~F.col("_first"))
    wh.publish("fact_qtl", wh.spark.createDataFrame([], schemas.FACT_QTL))
    before = wh.redeliver(raw.join(files.where(F.col("_first") | F.col("tissue_id").isNull()).select(*FILE), FILE, "left_semi"))
    after = wh.redeliver(raw.join(again.select(*FILE), FILE, "left_semi"))
    return slice_changes(before, after, again)


def load_overridden_files(wh: Warehouse, overrides: DataFrame) -> DataFrame:
    """Load files whose names match no tissue or several into the tissues that ``overrides``
    (file_path, tissue_id; one row per file) names, and return the rows they add.

    They compete with the other files of their tissue for the latest delivery, so only these
    tissues are loaded again.  Files still without a tissue stay in ``qtl_load_rejects``."""
    raw, genes = wh.inputs.qtl_raw, wh.table("dim_gene")
    wh.table("fact_qtl")
    inventory = qtl_load.qtl_file_inventory(raw, wh.table("dim_tissue"), overrides)
    files = wh.publish("overridden_inventory", qtl_load.with_source_ids(inventory, wh.table("dim_data_source")))
    named = files.where((F.col("n_matches") != 1) & F.col("tissue_id").isNotNull())
    touched = files.join(named.select(*SLICE).distinct(), SLICE, "left_semi").select(*FILE)
    wh.redeliver(raw.join(touched, FILE, "left_semi"), overrides)
    return qtl_load.load_qtl(raw, named, genes)
