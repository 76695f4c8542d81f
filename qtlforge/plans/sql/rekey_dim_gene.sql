-- Autosomal annotation rows of the legacy fact's ids, keyed by the dense rank of the id.
WITH a AS (
  SELECT ensembl_gene_id AS ensembl_id, hgnc_symbol AS gene_symbol, CAST(chromosome_name AS TINYINT) AS chromosome,
         start_position AS start_pos, end_position AS end_pos, gene_biotype
  FROM gene_annotation
  WHERE ensembl_gene_id IN (SELECT ensembl_id FROM qtl_legacy)
    AND chromosome_name IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16',
                            '17','18','19','20','21','22')
)
SELECT CAST(dense_rank() OVER (ORDER BY ensembl_id) AS INTEGER) AS gene_id, * FROM a
