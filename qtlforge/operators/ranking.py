"""Tissue ranking of a target's associations (the browser's top-k tissues)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_TISSUES = 4
OTHER_LABEL = "Other"


def tissue_scores(rows: DataFrame, target: Sequence[str], tissue: str = "tissue_id", p: str = "pvalue") -> DataFrame:
    """Per target and tissue: the best (smallest) p-value, the row count and
    the tissue's rank among the target's tissues (ties go to the lower id).

    The scores are an aggregate, so a gene with a large share of all rows is
    combined map-side; only one row per (target, tissue) reaches the window.
    """
    scores = rows.groupBy(*target, tissue).agg(
        F.min(p).alias("tissue_score"), F.count(F.lit(1)).alias("n_rows")
    )
    order = Window.partitionBy(*target).orderBy(F.col("tissue_score").asc_nulls_last(), F.col(tissue).asc())
    return scores.withColumn("tissue_rank", F.row_number().over(order))


def label_top_tissues(smts_col: str = "smts", rank_col: str = "tissue_rank", k: int = TOP_TISSUES):
    """The broad tissue label, or 'Other' beyond the k best tissues."""
    return F.when(F.col(rank_col) > F.lit(k), F.lit(OTHER_LABEL)).otherwise(F.col(smts_col))
