-- Genes with a significant eQTL per source and tissue, at a false discovery rate of 5%.
WITH {{warehouse}}, {{tested}}
SELECT source_name, tissue_id, ensembl_id, n_variants, top_snp_id, min_pvalue, gene_pvalue, qvalue, qvalue <= 0.05 AS is_egene
FROM egenes
