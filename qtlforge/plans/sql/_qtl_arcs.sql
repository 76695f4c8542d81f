-- region_qtls rows and the arcs above score 4 (needs the warehouse expressions).
region_qtls AS (
  SELECT r.region, g.gene_symbol, (g.start_pos + g.end_pos) / 2.0 AS gene_midpoint, f.chromosome, f.build_37_pos, f.pvalue
  FROM search_regions r JOIN fact_qtl f ON f.chromosome = r.chromosome AND f.build_37_pos BETWEEN r.start_pos AND r.end_pos
  JOIN dim_gene g ON f.gene_id = g.gene_id
),
qtl_arcs AS (
  SELECT region, gene_symbol, gene_midpoint, CAST(floor(gene_midpoint + 0.5) AS BIGINT) AS gene_node, build_37_pos, pvalue,
         floor(gene_midpoint + 0.5) / 1e6 AS gene_mb, build_37_pos / 1e6 AS variant_mb,
         -log10(pvalue + 1e-20) AS score, 1 / (pvalue + 1e-20) AS weight
  FROM region_qtls
  WHERE CASE WHEN pvalue = 0 THEN true WHEN pvalue > 0 THEN -log10(pvalue) > 4 ELSE false END
)
