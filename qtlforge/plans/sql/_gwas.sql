-- locate_gwas_snps rows as gwas_located.
gwas_norm AS (
  SELECT *, CASE WHEN starts_with(chr, 'chr') THEN substr(chr, 4) ELSE chr END AS bare FROM gwas_stats
),
gwas_sp AS (
  SELECT snp, pos, CASE WHEN starts_with(chrom, 'chr') THEN substr(chrom, 4) ELSE chrom END AS bare FROM snp_positions
),
gwas_located AS (
  SELECT study, snp, CAST(bare AS INTEGER) AS chromosome, pos, p FROM gwas_norm
  WHERE chr IS NOT NULL AND pos IS NOT NULL
    AND bare IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22')
  UNION ALL
  SELECT g.study, g.snp, CAST(sp.bare AS INTEGER), sp.pos, g.p
  FROM gwas_stats g JOIN gwas_sp sp ON g.snp = sp.snp
  WHERE (g.chr IS NULL OR g.pos IS NULL)
    AND sp.bare IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22')
)
