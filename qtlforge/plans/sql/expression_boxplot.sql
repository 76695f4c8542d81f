-- Box-plot numbers of every gene's expression per tissue.
WITH {{warehouse}}, {{expression}},
q AS (
  SELECT gene_symbol, tissue_id, min(smtsd) AS smtsd, count(*) AS n, quantile_cont(rpkm, 0.25) AS q1,
         quantile_cont(rpkm, 0.5) AS median, quantile_cont(rpkm, 0.75) AS q3
  FROM gene_expression GROUP BY gene_symbol, tissue_id
)
SELECT q.gene_symbol, q.tissue_id, q.smtsd, q.n, q.q1, q.median, q.q3,
       min(e.rpkm) FILTER (e.rpkm >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(e.rpkm) FILTER (e.rpkm <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (e.rpkm < q.q1 - 1.5 * (q.q3 - q.q1) OR e.rpkm > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN gene_expression e ON e.gene_symbol = q.gene_symbol AND e.tissue_id = q.tissue_id
GROUP BY ALL
