-- Plot points of every gene's eQTLs.
WITH {{warehouse}}, {{gene_qtls}}
SELECT gene_symbol, chromosome, build_37_pos, pvalue, build_37_pos / 1e6 AS position_mb,
       -log10(pvalue + 1e-20) AS score, sqrt(1 / (pvalue + 1e-50)) AS weight, smts AS label, smtsd
FROM gene_qtls
