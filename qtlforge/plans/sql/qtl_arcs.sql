-- Weighted gene-to-variant arcs of every search region above score 4.
WITH {{warehouse}}, {{qtl_arcs}}
SELECT * FROM qtl_arcs
