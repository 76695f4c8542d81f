"""qtlforge: an eQTL and gene-expression warehouse built on Spark DataFrames.

The package loads per-tissue association files, wide expression matrices and
annotation tables into a Parquet star schema, and answers questions by gene,
variant or genomic region.  Every job is a DataFrame plan: one scan of the
inputs, joins and aggregations that Catalyst plans, and written tables that
later queries reuse.

Sub-packages:

* ``sources``    readers and writers for the delivered tables and text files
* ``functions``  column expressions (id parsing, labels, scores, chromosomes)
* ``operators``  reusable DataFrame operators (numbering, range joins, statistics)
* ``plans``      the warehouse build and the analysis queries
* ``streaming``  incremental loads and running GWAS leads on Structured Streaming
"""

__version__ = "0.1.0"
