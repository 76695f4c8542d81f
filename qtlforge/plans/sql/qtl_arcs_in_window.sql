-- Arcs whose gene node and variant both lie inside their region, numbered per region.
WITH {{warehouse}}, {{qtl_arcs}},
kept AS (
  SELECT a.* FROM qtl_arcs a JOIN search_regions r ON a.region = r.region
  WHERE a.gene_node BETWEEN r.start_pos AND r.end_pos AND a.build_37_pos BETWEEN r.start_pos AND r.end_pos
)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY gene_node, build_37_pos, gene_symbol, pvalue) AS INTEGER) AS edge_order,
       gene_symbol, gene_node, build_37_pos, pvalue, score, weight
FROM kept
