-- Smallest and largest eQTL variant position of every search region.
WITH {{warehouse}}, {{qtl_arcs}}
SELECT region, min(build_37_pos) AS first_pos, max(build_37_pos) AS last_pos, count(*) AS n_rows,
       count(DISTINCT gene_symbol) AS n_genes
FROM region_qtls GROUP BY region
