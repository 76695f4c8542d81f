-- Rows the association load refuses, with the reason.
WITH {{warehouse}}
SELECT file_path, delivered_at, ensembl_id, snp_id, pvalue,
       CASE WHEN n_matches = 0 THEN 'no_tissue' WHEN n_matches > 1 THEN 'ambiguous_tissue' ELSE 'bad_variant' END AS reason
FROM wh_considered
WHERE pvalue < 0.1 AND (n_matches <> 1 OR NOT variant_ok)
