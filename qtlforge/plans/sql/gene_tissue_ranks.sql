-- Per gene symbol and tissue: best p-value, row count and rank among the gene's tissues.
WITH {{warehouse}},
s AS (
  SELECT upper(g.gene_symbol) AS gene_symbol, f.tissue_id, min(f.pvalue) AS tissue_score, count(*) AS n_rows
  FROM fact_qtl f JOIN dim_gene g ON f.gene_id = g.gene_id GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY gene_symbol ORDER BY tissue_score, tissue_id) AS INTEGER) AS tissue_rank,
       row_number() OVER (PARTITION BY gene_symbol ORDER BY tissue_score, tissue_id) <= 4 AS is_named
FROM s
