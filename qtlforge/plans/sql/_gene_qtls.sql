-- gene_qtls rows (needs the warehouse expressions).
gq_rows AS (
  SELECT upper(g.gene_symbol) AS target, g.gene_symbol, f.* FROM fact_qtl f JOIN dim_gene g ON f.gene_id = g.gene_id
),
gq_ranks AS (
  SELECT target, tissue_id, row_number() OVER (PARTITION BY target ORDER BY min(pvalue), tissue_id) AS tissue_rank
  FROM gq_rows GROUP BY target, tissue_id
),
gene_qtls AS (
  SELECT r.gene_symbol, r.chromosome, r.build_37_pos, r.A1, r.A2, r.pvalue,
         CASE WHEN k.tissue_rank > 4 THEN 'Other' ELSE t.smts END AS smts, t.smtsd,
         CAST(k.tissue_rank AS INTEGER) AS tissue_rank
  FROM gq_rows r JOIN gq_ranks k ON r.target = k.target AND r.tissue_id = k.tissue_id
  JOIN dim_tissue t ON r.tissue_id = t.tissue_id
)
