-- Kernel densities of eQTL scores per gene under each GWAS peak, and the uniform null.
WITH {{warehouse}}, {{gwas}}, {{gwas_regions}}, {{peaks}},
x AS (SELECT study, region, gene_symbol, -log10(pvalue) AS x FROM peak_rows WHERE pvalue > 0),
stats AS (
  SELECT study, region, gene_symbol, count(*) AS n, stddev_samp(x) AS s,
         quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, max(abs(x)) AS ax
  FROM x GROUP BY ALL HAVING count(*) >= 2
),
bw AS (
  SELECT *, CASE WHEN h0 > 0 THEN h0 WHEN s > 0 THEN s WHEN ax > 0 THEN ax ELSE 1 END AS h
  FROM (SELECT *, 0.9 * least(s, iqr / 1.34) * pow(n, -0.2) AS h0 FROM stats)
),
rng AS (
  SELECT x.study, x.region, min(x.x) AS lo, max(x.x) AS hi
  FROM x JOIN bw USING (study, region, gene_symbol) GROUP BY ALL
),
grid AS (
  SELECT study, region, k AS grid_index, lo + (k - 1) * (hi - lo) / 511.0 AS g
  FROM rng CROSS JOIN range(1, 513) t(k)
)
SELECT b.study, b.region, b.gene_symbol AS series, CAST(gr.grid_index AS INTEGER) AS grid_index, gr.g AS x,
       sum(exp(-0.5 * pow((gr.g - x.x) / b.h, 2)) / sqrt(2 * pi())) / (b.n * b.h) AS density
FROM bw b JOIN grid gr USING (study, region) JOIN x USING (study, region, gene_symbol)
GROUP BY b.study, b.region, b.gene_symbol, gr.grid_index, gr.g, b.n, b.h
UNION ALL
SELECT study, region, 'the null', CAST(grid_index AS INTEGER), g, CASE WHEN g > 2 THEN ln(10) * pow(10, -g) / 0.01 ELSE 0 END
FROM grid
