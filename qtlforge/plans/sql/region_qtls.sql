-- eQTLs whose variant lies in each search region, with the gene's symbol and midpoint.
WITH {{warehouse}}, {{qtl_arcs}}
SELECT * FROM region_qtls
