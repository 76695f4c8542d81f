-- Annotation rows whose Ensembl id or symbol occurs in more than one row.
SELECT 'ensembl_id' AS key_kind, n_rows, ensembl_gene_id, hgnc_symbol, chromosome_name, start_position, end_position, gene_biotype
FROM (SELECT *, count(*) OVER (PARTITION BY ensembl_gene_id) AS n_rows FROM gene_annotation) WHERE n_rows >= 2
UNION ALL
SELECT 'symbol', n_rows, ensembl_gene_id, hgnc_symbol, chromosome_name, start_position, end_position, gene_biotype
FROM (SELECT *, count(*) OVER (PARTITION BY hgnc_symbol) AS n_rows FROM gene_annotation WHERE hgnc_symbol <> '') WHERE n_rows >= 2
