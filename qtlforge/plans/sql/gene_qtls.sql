-- Every gene symbol's eQTLs, tissues ranked by best p-value, the four best named.
WITH {{warehouse}}, {{gene_qtls}}
SELECT * FROM gene_qtls
