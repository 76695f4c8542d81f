"""Tissue label clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_ws(label: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(label, r"^\s+|\s+$", "")


def is_blank(label: Column) -> Column:
    """NULL, or empty after trimming."""
    return label.isNull() | (trim_ws(label) == F.lit(""))
