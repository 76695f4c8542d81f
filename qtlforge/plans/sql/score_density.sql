-- Gaussian kernel density of every gene's eQTL scores on a 512-point grid.
WITH {{warehouse}},
x AS (
  SELECT g.gene_symbol, -log10(f.pvalue) AS x FROM fact_qtl f JOIN dim_gene g ON f.gene_id = g.gene_id WHERE f.pvalue > 0
),
stats AS (
  SELECT gene_symbol, count(*) AS n, stddev_samp(x) AS s, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
         max(abs(x)) AS ax, min(x) AS lo, max(x) AS hi
  FROM x GROUP BY gene_symbol HAVING count(*) >= 2
),
bw AS (
  SELECT *, CASE WHEN h0 > 0 THEN h0 WHEN s > 0 THEN s WHEN ax > 0 THEN ax ELSE 1 END AS h
  FROM (SELECT *, 0.9 * least(s, iqr / 1.34) * pow(n, -0.2) AS h0 FROM stats)
),
grid AS (SELECT gene_symbol, k AS grid_index, lo + (k - 1) * (hi - lo) / 511.0 AS g, n, h FROM bw CROSS JOIN range(1, 513) t(k))
SELECT gr.gene_symbol, CAST(gr.grid_index AS INTEGER) AS grid_index, gr.g AS x,
       sum(exp(-0.5 * pow((gr.g - x.x) / gr.h, 2)) / sqrt(2 * pi())) / (gr.n * gr.h) AS density
FROM grid gr JOIN x USING (gene_symbol)
GROUP BY gr.gene_symbol, gr.grid_index, gr.g, gr.n, gr.h
