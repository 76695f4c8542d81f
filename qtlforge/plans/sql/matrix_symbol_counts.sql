-- Matrix gene lines and distinct gene keys per symbol.
WITH {{warehouse}}
SELECT description AS gene_symbol, count(*) AS n_lines, count(DISTINCT split_part(name, '.', 1)) AS n_ids
FROM wh_gene_lines GROUP BY description
