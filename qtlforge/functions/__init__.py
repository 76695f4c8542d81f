"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from qtlforge.functions.chromosome import autosome_number, bare_chromosome, prefixed_chromosome
from qtlforge.functions.ids import file_name, gene_key, source_name, tissue_key, tissue_stub
from qtlforge.functions.labels import is_blank, trim_ws
from qtlforge.functions.scores import (
    association_score,
    arc_weight,
    gene_midpoint,
    gene_node,
    passes_score,
    point_weight,
    position_mb,
)
from qtlforge.functions.variants import AUTOSOMES, variant_columns

__all__ = [
    "AUTOSOMES", "arc_weight", "association_score", "autosome_number", "bare_chromosome",
    "file_name", "gene_key", "gene_midpoint", "gene_node", "is_blank", "passes_score",
    "point_weight", "position_mb", "prefixed_chromosome", "source_name", "tissue_key",
    "tissue_stub", "trim_ws", "variant_columns",
]
