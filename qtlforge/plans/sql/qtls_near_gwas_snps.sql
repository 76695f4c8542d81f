-- eQTL rows and genes within 50 bases of every located GWAS position.
WITH {{warehouse}}, {{gwas}},
p AS (SELECT DISTINCT study, chromosome, pos FROM gwas_located)
SELECT p.study, p.chromosome, p.pos, count(*) AS n_qtls, count(DISTINCT g.gene_symbol) AS n_genes, min(f.pvalue) AS min_qtl_pvalue
FROM p JOIN fact_qtl f ON f.chromosome = p.chromosome AND abs(f.build_37_pos - p.pos) <= 50
JOIN dim_gene g ON f.gene_id = g.gene_id
GROUP BY p.study, p.chromosome, p.pos
