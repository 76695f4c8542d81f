-- Association rows with p below 0.1, as written to the filtered copies.
SELECT file_path, delivered_at, ensembl_id, snp_id, beta, tstat, pvalue FROM qtl_raw WHERE pvalue < 0.1
