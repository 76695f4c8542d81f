-- Peak windows around each (study, region) lead SNP and the eQTL rows strictly inside
-- (needs the warehouse, gwas and gwas_regions expressions).
peak_lead AS (
  SELECT study, region, chromosome, arg_min(pos, (p, pos)) AS lead_pos FROM gwas_in_region GROUP BY study, region, chromosome
),
peak_window AS (
  SELECT l.study, l.region, l.chromosome, l.lead_pos, min(g.pos) AS window_start, max(g.pos) AS window_end
  FROM peak_lead l JOIN gwas_in_region g ON g.study = l.study AND g.region = l.region
  WHERE g.pos > l.lead_pos - 20000 AND g.pos < l.lead_pos + 20000
  GROUP BY l.study, l.region, l.chromosome, l.lead_pos
),
peak_rows AS (
  SELECT w.study, w.region, w.lead_pos, w.window_start, w.window_end, d.gene_symbol, f.pvalue
  FROM peak_window w JOIN fact_qtl f ON f.chromosome = w.chromosome
   AND f.build_37_pos > w.window_start AND f.build_37_pos < w.window_end
  JOIN dim_gene d ON f.gene_id = d.gene_id
)
