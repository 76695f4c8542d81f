-- Genes with an eQTL within 50 bases of every placed GWAS rsID.
WITH {{warehouse}},
targets AS (
  SELECT DISTINCT g.snp, CAST(regexp_replace(s.chrom, '^chr', '') AS INTEGER) AS chromosome, s.pos
  FROM (SELECT DISTINCT snp FROM gwas_stats WHERE starts_with(snp, 'rs')) g
  JOIN snp_positions s ON g.snp = s.snp
  WHERE regexp_replace(s.chrom, '^chr', '') IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15',
                                               '16','17','18','19','20','21','22')
)
SELECT DISTINCT t.snp, d.gene_symbol
FROM targets t JOIN fact_qtl f ON f.chromosome = t.chromosome AND abs(f.build_37_pos - t.pos) <= 50
JOIN dim_gene d ON f.gene_id = d.gene_id
