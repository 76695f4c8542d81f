-- Rows and distinct gene keys after each step of the association load.
WITH {{warehouse}},
flags AS (
  SELECT split_part(r.ensembl_id, '.', 1) AS k,
         coalesce(c.ok, false) AS latest_delivery,
         coalesce(c.ok, false) AND coalesce(r.pvalue < 0.1, false) AS p_below,
         coalesce(c.ok, false) AND coalesce(r.pvalue < 0.1, false) AND c.tissue_id IS NOT NULL AS resolved,
         coalesce(c.ok, false) AND coalesce(r.pvalue < 0.1, false) AND c.tissue_id IS NOT NULL
           AND len(string_split(r.snp_id, '_')) = 5
           AND split_part(r.snp_id, '_', 1) IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15',
                                                '16','17','18','19','20','21','22')
           AND regexp_full_match(split_part(r.snp_id, '_', 2), '[0-9]+')
           AND coalesce(TRY_CAST(split_part(r.snp_id, '_', 2) AS HUGEINT) <= 2147483647, false) AS parsed
  FROM qtl_raw r LEFT JOIN (
    SELECT file_path, delivered_at, tissue_id, (is_latest OR tissue_id IS NULL) AS ok FROM qtl_inv
  ) c ON r.file_path = c.file_path AND r.delivered_at = c.delivered_at
)
SELECT 'raw' AS step, count(*) AS rows, count(DISTINCT k) AS distinct_genes FROM flags
UNION ALL SELECT 'latest_delivery', count(*) FILTER (latest_delivery), count(DISTINCT k) FILTER (latest_delivery) FROM flags
UNION ALL SELECT 'p_below_0_1', count(*) FILTER (p_below), count(DISTINCT k) FILTER (p_below) FROM flags
UNION ALL SELECT 'tissue_resolved', count(*) FILTER (resolved), count(DISTINCT k) FILTER (resolved) FROM flags
UNION ALL SELECT 'variant_parsed', count(*) FILTER (parsed), count(DISTINCT k) FILTER (parsed) FROM flags
UNION ALL SELECT 'fact', count(*), count(DISTINCT g.ensembl_id) FROM fact_qtl f JOIN dim_gene g ON f.gene_id = g.gene_id
