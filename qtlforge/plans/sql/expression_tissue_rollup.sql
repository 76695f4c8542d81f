-- Expression summaries per detailed tissue, broad tissue and over all tissues.
WITH {{warehouse}}, {{expression}}
SELECT gene_symbol,
       CASE WHEN grouping(smtsd) = 0 THEN 'detailed' WHEN grouping(smts) = 0 THEN 'broad' ELSE 'all' END AS level,
       smts, smtsd, count(*) AS n, avg(rpkm) AS mean_rpkm, quantile_cont(rpkm, 0.5) AS median_rpkm
FROM gene_expression
GROUP BY GROUPING SETS ((gene_symbol, smts, smtsd), (gene_symbol, smts), (gene_symbol))
