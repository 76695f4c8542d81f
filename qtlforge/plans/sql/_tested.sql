-- Associations of latest deliveries with a valid variant and any p-value, and one effect for each
-- variant and gene (needs the warehouse expressions).
tested AS (
  SELECT split_part(file_path, '/', 1) AS source_name, tissue_id, split_part(ensembl_id, '.', 1) AS ensembl_id, snp_id, beta, tstat, pvalue
  FROM wh_considered WHERE tissue_id IS NOT NULL AND variant_ok AND pvalue BETWEEN 0 AND 1
),
effects AS (
  SELECT * FROM tested WHERE isfinite(beta) AND isfinite(tstat) AND beta <> 0 AND tstat <> 0
  QUALIFY row_number() OVER (PARTITION BY source_name, tissue_id, ensembl_id, snp_id ORDER BY abs(tstat) DESC, beta DESC, pvalue) = 1
),
egenes AS (
  SELECT *, min(gene_pvalue * m / r) OVER (PARTITION BY source_name, tissue_id ORDER BY gene_pvalue DESC) AS qvalue
  FROM (
    SELECT *, count(*) OVER (PARTITION BY source_name, tissue_id) AS m,
           count(*) OVER (PARTITION BY source_name, tissue_id ORDER BY gene_pvalue) AS r
    FROM (
      SELECT source_name, tissue_id, ensembl_id, count(DISTINCT snp_id) AS n_variants,
             first(snp_id ORDER BY pvalue, snp_id) AS top_snp_id, min(pvalue) AS min_pvalue,
             least(1.0, count(DISTINCT snp_id) * min(pvalue)) AS gene_pvalue
      FROM tested GROUP BY source_name, tissue_id, ensembl_id
    )
  )
)
