-- One label per distinct gene midpoint of every region's arcs.
WITH {{warehouse}}, {{qtl_arcs}}
SELECT region, gene_midpoint, CAST(floor(gene_midpoint + 0.5) AS BIGINT) AS gene_node, min(gene_symbol) AS label, count(*) AS n_arcs
FROM qtl_arcs GROUP BY region, gene_midpoint
