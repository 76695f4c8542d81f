-- Every GWAS upload row typed and validated, with the first failed check.
SELECT study, snp, chr, pos, p, form, reason IS NULL AS valid, reason
FROM (
  SELECT *, CASE WHEN p IS NULL THEN 'null_p'
                 WHEN isnan(p) OR p < 0 OR p > 1 THEN 'bad_p'
                 WHEN form = 'positioned' AND pos IS NULL THEN 'no_position'
                 WHEN form = 'positioned' AND regexp_replace(chr, '^chr', '') NOT IN
                      ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22')
                   THEN 'bad_chromosome'
                 WHEN form = 'rsid' AND snp IS NULL THEN 'no_snp' END AS reason
  FROM (SELECT *, CASE WHEN chr IS NOT NULL THEN 'positioned' ELSE 'rsid' END AS form FROM gwas_stats)
)
