-- The genes linked to the variants of one stretch of a chromosome, strongest first.
WITH {{warehouse}},
hits AS (
  SELECT f.build_37_pos, g.gene_symbol, min(f.pvalue) AS min_pvalue, first(f.tissue_id ORDER BY f.pvalue, f.tissue_id) AS tissue_id,
         count(DISTINCT f.tissue_id) AS n_tissues
  FROM fact_qtl f JOIN dim_gene g ON f.gene_id = g.gene_id
  WHERE f.chromosome = 7 AND f.build_37_pos BETWEEN 41000000 AND 42000000
  GROUP BY f.build_37_pos, g.gene_symbol
)
SELECT CAST(7 AS TINYINT) AS chromosome, build_37_pos, gene_symbol, min_pvalue, smtsd, n_tissues,
       row_number() OVER (ORDER BY min_pvalue, build_37_pos, gene_symbol) AS pvalue_order,
       row_number() OVER (ORDER BY build_37_pos, gene_symbol) AS variant_order
FROM hits JOIN dim_tissue USING (tissue_id)
