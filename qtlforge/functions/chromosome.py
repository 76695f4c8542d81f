"""Chromosome labels: 'chr16' and '16' forms, and the autosome number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from qtlforge.functions.variants import AUTOSOMES


def bare_chromosome(label: Column) -> Column:
    """The label without one leading 'chr' (case-sensitive)."""
    return F.regexp_replace(label, r"^chr", "")


def prefixed_chromosome(label: Column) -> Column:
    return F.concat(F.lit("chr"), bare_chromosome(label))


def autosome_number(label: Column) -> Column:
    """1-22 for autosome labels in either form, NULL for X, Y, MT and alt contigs."""
    bare = bare_chromosome(label)
    return F.when(bare.isin(*AUTOSOMES), bare.try_cast("int"))
