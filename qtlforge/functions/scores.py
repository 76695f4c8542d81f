"""Display scores and positions of associations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offsets added to p before taking logs or reciprocals, so that p = 0 stays finite:
# eQTL scores and arc weights use 1e-20, GWAS scores and point weights 1e-50.
EQTL_EPS = 1e-20
GWAS_EPS = 1e-50


def association_score(p: Column, eps: float = EQTL_EPS) -> Column:
    """-log10(p + eps)."""
    return -F.log10(p + F.lit(eps))


def passes_score(p: Column, threshold: float) -> Column:
    """-log10(p) > threshold, strictly and without offset; p = 0 always passes."""
    return (p == F.lit(0.0)) | (-F.log10(p) > F.lit(float(threshold)))


def point_weight(p: Column) -> Column:
    return F.sqrt(F.lit(1.0) / (p + F.lit(GWAS_EPS)))


def arc_weight(p: Column) -> Column:
    return F.lit(1.0) / (p + F.lit(EQTL_EPS))


def position_mb(pos: Column) -> Column:
    return pos.cast("double") / F.lit(1e6)


def gene_midpoint(start: Column, end: Column) -> Column:
    """Unrounded midpoint; halves are exact in a double."""
    return (start.cast("double") + end.cast("double")) / F.lit(2.0)


def gene_node(midpoint: Column) -> Column:
    """Arc-diagram node position: the midpoint rounded half up."""
    return F.floor(midpoint + F.lit(0.5)).cast("bigint")
