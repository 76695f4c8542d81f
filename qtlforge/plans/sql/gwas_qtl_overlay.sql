-- GWAS points and significant eQTL arcs of every study and region on one axis.
WITH {{warehouse}}, {{qtl_arcs}}, {{gwas}}, {{gwas_regions}}
SELECT study, region, 'gwas' AS track, snp, CAST(NULL AS VARCHAR) AS gene_symbol, pos / 1e6 AS x_mb,
       CAST(NULL AS DOUBLE) AS x2_mb, -log10(p + 1e-50) AS score
FROM gwas_in_region
UNION ALL
SELECT s.study, a.region, 'eqtl', NULL, a.gene_symbol, a.gene_mb, a.variant_mb, a.score
FROM (SELECT DISTINCT study FROM gwas_stats) s CROSS JOIN qtl_arcs a
