-- Legacy fact rows with p at most 0.1 or missing.
SELECT * FROM qtl_legacy WHERE pvalue <= 0.1 OR pvalue IS NULL
