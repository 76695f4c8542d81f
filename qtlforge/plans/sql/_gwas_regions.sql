-- Located GWAS rows with a p-value inside each search region (needs the gwas expressions).
gwas_in_region AS (
  SELECT g.study, r.region, g.snp, g.chromosome, g.pos, g.p
  FROM gwas_located g JOIN search_regions r ON g.chromosome = r.chromosome AND g.pos BETWEEN r.start_pos AND r.end_pos
  WHERE g.p IS NOT NULL
)
