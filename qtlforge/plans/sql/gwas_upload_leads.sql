-- Once every upload has streamed in, the leads equal the batch lead SNPs.
WITH {{gwas}}, {{gwas_regions}}
SELECT study, region, arg_min(snp, (p, pos, snp IS NULL, snp)) AS lead_snp, arg_min(pos, (p, pos)) AS lead_pos,
       min(p) AS lead_p, count(*) AS n_snps
FROM gwas_in_region GROUP BY study, region
