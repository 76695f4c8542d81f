-- Every annotation row of each matrix symbol, unmatched symbols kept with null columns.
WITH {{warehouse}},
s AS (SELECT DISTINCT description AS gene_symbol FROM wh_gene_lines)
SELECT s.gene_symbol, a.ensembl_gene_id, a.hgnc_symbol, a.chromosome_name, a.start_position, a.end_position, a.gene_biotype
FROM s LEFT JOIN gene_annotation a ON a.hgnc_symbol <> '' AND upper(a.hgnc_symbol) = upper(s.gene_symbol)
