-- eQTL rows per gene strictly inside each lead SNP's peak window.
WITH {{warehouse}}, {{gwas}}, {{gwas_regions}}, {{peaks}}
SELECT study, region, lead_pos, window_start, window_end, gene_symbol, count(*) AS n_qtls
FROM peak_rows GROUP BY ALL
