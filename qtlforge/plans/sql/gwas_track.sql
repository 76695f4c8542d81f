-- GWAS plot points of every study and region with the points' extent.
WITH {{gwas}}, {{gwas_regions}}
SELECT study, region, snp, pos, p, pos / 1e6 AS position_mb, -log10(p + 1e-50) AS score,
       min(pos) OVER (PARTITION BY study, region) AS extent_start, max(pos) OVER (PARTITION BY study, region) AS extent_end
FROM gwas_in_region
