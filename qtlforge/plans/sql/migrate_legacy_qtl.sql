-- The legacy fact with p < 0.1 re-keyed to integer gene ids and gene chromosomes.
WITH a AS (
  SELECT ensembl_gene_id AS ensembl_id, CAST(chromosome_name AS TINYINT) AS chromosome
  FROM gene_annotation
  WHERE ensembl_gene_id IN (SELECT ensembl_id FROM qtl_legacy)
    AND chromosome_name IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16',
                            '17','18','19','20','21','22')
), k AS (
  SELECT DISTINCT ensembl_id, CAST(dense_rank() OVER (ORDER BY ensembl_id) AS INTEGER) AS gene_id, chromosome FROM a
)
SELECT k.gene_id, CAST(l.tissue AS TINYINT) AS tissue_id, k.chromosome, l.build_37_pos, l.beta, l.tstat, l.pvalue, l.source_name
FROM qtl_legacy l JOIN k ON l.ensembl_id = k.ensembl_id
WHERE l.pvalue < 0.1
