"""Identifier expressions: gene keys, sources and tissue keys of file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every association file is named "<Tissue_label>" followed by this suffix.
QTL_FILE_SUFFIX = "_Analysis_cis-eQTLs.txt"
# Length of the tissue key cut from a file name, and of the tissue label prefix
# it is looked up in.
TISSUE_KEY_LENGTH = 16
TISSUE_STUB_LENGTH = 18


def gene_key(ensembl_id: Column) -> Column:
    """Unversioned gene key: the text before the first '.' (all of it if none)."""
    return F.substring_index(ensembl_id, ".", 1)


def source_name(file_path: Column) -> Column:
    """The cohort (data source) that delivered a file: the path before its first '/'."""
    return F.substring_index(file_path, "/", 1)


def file_name(file_path: Column) -> Column:
    """The file name: the path after its last '/'."""
    return F.substring_index(file_path, "/", -1)


def tissue_key(file_path: Column) -> Column:
    """Tissue key of an association file.

    The file name without its suffix (the last 23 characters), with '_' turned
    into spaces and cut to 16 characters.
    """
    name = file_name(file_path)
    label = F.left(name, F.length(name) - F.lit(len(QTL_FILE_SUFFIX)))
    return F.left(F.translate(label, "_", " "), F.lit(TISSUE_KEY_LENGTH))


def tissue_stub(smtsd: Column) -> Column:
    """The text a tissue key is looked up in: the first 18 characters of the
    detailed tissue label, with ' - ' then turned into one space."""
    return F.replace(F.left(smtsd, F.lit(TISSUE_STUB_LENGTH)), F.lit(" - "), F.lit(" "))
