-- Key and NOT NULL violations of the built warehouse (all zero for a correct build).
WITH {{warehouse}}, {{expression}}
SELECT 'dim_gene_id_unique' AS rule, count(*) AS violations
  FROM (SELECT count(*) OVER (PARTITION BY gene_id) AS c FROM dim_gene) WHERE c >= 2
UNION ALL SELECT 'dim_tissue_id_unique', count(*) FROM (SELECT count(*) OVER (PARTITION BY tissue_id) AS c FROM dim_tissue) WHERE c >= 2
UNION ALL SELECT 'dim_gene_not_null', count(*) FROM dim_gene
  WHERE gene_id IS NULL OR ensembl_id IS NULL OR gene_symbol IS NULL OR chromosome IS NULL OR start_pos IS NULL OR end_pos IS NULL
UNION ALL SELECT 'fact_qtl_tissue_fk', count(*) FROM fact_qtl WHERE tissue_id NOT IN (SELECT tissue_id FROM dim_tissue) OR tissue_id IS NULL
UNION ALL SELECT 'fact_qtl_source_fk', count(*) FROM fact_qtl WHERE source_id NOT IN (SELECT source_id FROM dim_data_source) OR source_id IS NULL
UNION ALL SELECT 'fact_qtl_not_null', count(*) FROM fact_qtl
  WHERE gene_id IS NULL OR tissue_id IS NULL OR chromosome IS NULL OR build_37_pos IS NULL OR source_id IS NULL
UNION ALL SELECT 'fact_expr_gene_fk', count(*) FROM fact_expr WHERE gene_id NOT IN (SELECT gene_id FROM dim_gene) OR gene_id IS NULL
UNION ALL SELECT 'fact_expr_tissue_fk', count(*) FROM fact_expr WHERE tissue_id NOT IN (SELECT tissue_id FROM dim_tissue) OR tissue_id IS NULL
UNION ALL SELECT 'fact_expr_source_fk', count(*) FROM fact_expr WHERE source_id NOT IN (SELECT source_id FROM dim_data_source) OR source_id IS NULL
UNION ALL SELECT 'fact_expr_rpkm_not_null', count(*) FROM fact_expr WHERE rpkm IS NULL
