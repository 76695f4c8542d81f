-- Best p-value per variant position and gene symbol.
WITH {{warehouse}}
SELECT f.chromosome, f.build_37_pos, g.gene_symbol, min(f.pvalue) AS min_pvalue, count(*) AS n_rows
FROM fact_qtl f JOIN dim_gene g ON f.gene_id = g.gene_id GROUP BY 1, 2, 3
