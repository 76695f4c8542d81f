-- Display scores and weights of every loaded association.
WITH {{warehouse}}
SELECT gene_id, tissue_id, source_id, chromosome, build_37_pos, pvalue, build_37_pos / 1e6 AS position_mb,
       -log10(pvalue + 1e-20) AS score, sqrt(1 / (pvalue + 1e-50)) AS point_weight, 1 / (pvalue + 1e-20) AS arc_weight
FROM fact_qtl
