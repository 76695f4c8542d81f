-- eQTLs at exactly each placed GWAS rsID's position, tissues ranked per SNP.
WITH {{warehouse}},
targets AS (
  SELECT DISTINCT g.snp, CAST(regexp_replace(s.chrom, '^chr', '') AS INTEGER) AS chromosome, s.pos
  FROM (SELECT DISTINCT snp FROM gwas_stats WHERE starts_with(snp, 'rs')) g
  JOIN snp_positions s ON g.snp = s.snp
  WHERE regexp_replace(s.chrom, '^chr', '') IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15',
                                               '16','17','18','19','20','21','22')
),
rows AS (
  SELECT t.snp, d.gene_symbol, f.*
  FROM targets t JOIN fact_qtl f ON f.chromosome = t.chromosome AND f.build_37_pos = t.pos
  JOIN dim_gene d ON f.gene_id = d.gene_id
),
ranks AS (
  SELECT snp, tissue_id, row_number() OVER (PARTITION BY snp ORDER BY min(pvalue), tissue_id) AS tissue_rank
  FROM rows GROUP BY snp, tissue_id
)
SELECT r.snp, r.gene_symbol, r.chromosome, r.build_37_pos, r.A1, r.A2, r.pvalue,
       CASE WHEN k.tissue_rank > 4 THEN 'Other' ELSE t.smts END AS smts, t.smtsd, CAST(k.tissue_rank AS INTEGER) AS tissue_rank
FROM rows r JOIN ranks k ON r.snp = k.snp AND r.tissue_id = k.tissue_id
JOIN dim_tissue t ON r.tissue_id = t.tissue_id
