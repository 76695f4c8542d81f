-- Matrix symbols the annotation does not know, with their line counts.
WITH {{warehouse}}
SELECT description AS gene_symbol, count(*) AS n_lines FROM wh_gene_lines
WHERE upper(description) NOT IN (SELECT upper(hgnc_symbol) FROM gene_annotation WHERE hgnc_symbol <> '')
GROUP BY description
