"""Explicit schemas of the delivered tables and of the warehouse tables.

Every read binds these schemas; nothing is inferred.
"""

from pyspark.sql.types import (
    ByteType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, B, TS = StringType(), DoubleType(), IntegerType(), LongType(), ByteType(), TimestampType()

# Delivered inputs.
QTL_RAW = _schema(("file_path", S), ("delivered_at", TS), ("ensembl_id", S), ("snp_id", S),
                  ("beta", D), ("tstat", D), ("pvalue", D))
GCT_LINES = _schema(("file_path", S), ("line_no", L), ("line", S))
SAMPLE_ATTRIBUTES = _schema(("SAMPID", S), ("SMTS", S), ("SMTSD", S), ("SMCENTER", S), ("SMRIN", D),
                            ("SMATSSCR", I), ("SMNABTCH", S), ("SMTSISCH", I))
GENE_ANNOTATION = _schema(("ensembl_gene_id", S), ("hgnc_symbol", S), ("chromosome_name", S),
                          ("start_position", I), ("end_position", I), ("external_gene_name", S),
                          ("gene_biotype", S))
SNP_POSITIONS = _schema(("snp", S), ("chrom", S), ("pos", I), ("strand", S))
GWAS_STATS = _schema(("study", S), ("snp", S), ("chr", S), ("pos", I), ("p", D))
SEARCH_REGIONS = _schema(("region", L), ("chromosome", I), ("start_pos", I), ("end_pos", I))
TISSUE_FIXES = _schema(("smtsd_seen", S), ("smts", S), ("smtsd", S))
QTL_LEGACY = _schema(("ensembl_id", S), ("tissue", B), ("build_37_pos", I), ("beta", D), ("tstat", D),
                     ("pvalue", D), ("source_name", S))

INPUTS = {
    "qtl_raw": QTL_RAW,
    "gct_lines": GCT_LINES,
    "sample_attributes": SAMPLE_ATTRIBUTES,
    "gene_annotation": GENE_ANNOTATION,
    "snp_positions": SNP_POSITIONS,
    "gwas_stats": GWAS_STATS,
    "search_regions": SEARCH_REGIONS,
    "tissue_fixes": TISSUE_FIXES,
    "qtl_legacy": QTL_LEGACY,
}

# Warehouse tables (star schema).
DIM_GENE = _schema(("gene_id", I), ("ensembl_id", S), ("gene_symbol", S), ("chromosome", B),
                   ("start_pos", I), ("end_pos", I), ("gene_biotype", S))
DIM_TISSUE = _schema(("tissue_id", B), ("smts", S), ("smtsd", S))
DIM_DATA_SOURCE = _schema(("source_id", B), ("source_name", S), ("source_description", S))
FACT_QTL = _schema(("gene_id", I), ("tissue_id", B), ("chromosome", B), ("build_37_pos", I), ("A1", S),
                   ("A2", S), ("beta", D), ("tstat", D), ("pvalue", D), ("source_id", B))
FACT_EXPR = _schema(("gene_id", I), ("tissue_id", B), ("source_id", B), ("sample_id", S), ("rpkm", D))

WAREHOUSE = {
    "dim_gene": DIM_GENE,
    "dim_tissue": DIM_TISSUE,
    "dim_data_source": DIM_DATA_SOURCE,
    "fact_qtl": FACT_QTL,
    "fact_expr": FACT_EXPR,
}
