-- Every loaded association with its variant's offsets from its gene's ends.
WITH {{warehouse}}
SELECT f.gene_id, g.gene_symbol, f.tissue_id, f.source_id, f.chromosome, f.build_37_pos, f.pvalue,
       CAST(f.build_37_pos AS BIGINT) - g.start_pos AS offset_from_start,
       CAST(f.build_37_pos AS BIGINT) - g.end_pos AS offset_from_end,
       f.build_37_pos BETWEEN g.start_pos AND g.end_pos AS inside_gene
FROM fact_qtl f JOIN dim_gene g ON f.gene_id = g.gene_id
