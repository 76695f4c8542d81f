-- Rows and distinct genes of every warehouse table; of the facts, per source and tissue.
WITH {{warehouse}}, {{expression}}
SELECT 'dim_gene' AS table_name, CAST(NULL AS TINYINT) AS source_id, CAST(NULL AS TINYINT) AS tissue_id,
       count(*) AS row_count, count(DISTINCT gene_id) AS gene_count FROM dim_gene
UNION ALL SELECT 'dim_tissue', NULL, NULL, count(*), NULL FROM dim_tissue
UNION ALL SELECT 'dim_data_source', NULL, NULL, count(*), NULL FROM dim_data_source
UNION ALL SELECT 'fact_qtl', source_id, tissue_id, count(*), count(DISTINCT gene_id) FROM fact_qtl GROUP BY source_id, tissue_id
UNION ALL SELECT 'fact_expr', source_id, tissue_id, count(*), count(DISTINCT gene_id) FROM fact_expr GROUP BY source_id, tissue_id
