-- fact_qtl: latest deliveries of resolved files, p < 0.1, valid variants, joined to dim_gene.
WITH {{warehouse}}
SELECT * FROM fact_qtl
