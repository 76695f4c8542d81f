-- Association and expression coverage per source and tissue.
WITH {{warehouse}}, {{expression}},
q AS (
  SELECT source_id, tissue_id, count(*) AS qtl_rows, count(DISTINCT gene_id) AS qtl_genes,
         count(DISTINCT (chromosome, build_37_pos)) AS qtl_variants
  FROM fact_qtl GROUP BY ALL
),
e AS (
  SELECT source_id, tissue_id, count(DISTINCT sample_id) AS expr_samples, count(DISTINCT gene_id) AS expr_genes
  FROM fact_expr GROUP BY ALL
),
b AS (
  SELECT coalesce(q.source_id, e.source_id) AS source_id, coalesce(q.tissue_id, e.tissue_id) AS tissue_id,
         coalesce(qtl_rows, 0) AS qtl_rows, coalesce(qtl_genes, 0) AS qtl_genes, coalesce(qtl_variants, 0) AS qtl_variants,
         coalesce(expr_samples, 0) AS expr_samples, coalesce(expr_genes, 0) AS expr_genes
  FROM q FULL OUTER JOIN e ON q.source_id = e.source_id AND q.tissue_id = e.tissue_id
)
SELECT b.source_id, b.tissue_id, t.smts, t.smtsd, qtl_rows, qtl_genes, qtl_variants, expr_samples, expr_genes
FROM b LEFT JOIN dim_tissue t ON b.tissue_id = t.tissue_id
