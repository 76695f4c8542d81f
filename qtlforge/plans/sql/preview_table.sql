-- The first ten fact rows in a repeatable order.
WITH {{warehouse}}
SELECT CAST(row_number() OVER (ORDER BY gene_id, tissue_id, source_id, chromosome, build_37_pos, A1, A2, pvalue, beta, tstat NULLS LAST) AS INTEGER) AS row_no,
       gene_id, tissue_id, source_id, chromosome, build_37_pos, A1, A2, beta, tstat, pvalue
FROM fact_qtl
ORDER BY row_no LIMIT 10
