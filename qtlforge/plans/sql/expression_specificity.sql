-- Tau tissue-specificity index of every gene over log2(1 + median RPKM) per tissue.
WITH {{warehouse}}, {{expression}},
m AS (
  SELECT gene_symbol, tissue_id, min(smtsd) AS smtsd, quantile_cont(rpkm, 0.5) AS median_rpkm
  FROM gene_expression GROUP BY gene_symbol, tissue_id
),
y AS (SELECT *, log2(1 + greatest(median_rpkm, 0)) AS y FROM m),
g AS (
  SELECT gene_symbol, count(*) AS n_tissues, max(y) AS ymax, sum(y) AS ysum,
         arg_min(smtsd, (-median_rpkm, tissue_id)) AS top_tissue, max(median_rpkm) AS top_median_rpkm
  FROM y GROUP BY gene_symbol
)
SELECT gene_symbol, n_tissues, top_tissue, top_median_rpkm,
       CASE WHEN n_tissues > 1 AND ymax > 0 THEN (n_tissues - ysum / ymax) / (n_tissues - 1) END AS tau
FROM g
