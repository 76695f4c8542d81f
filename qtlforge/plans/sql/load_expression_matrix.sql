-- Expression facts of every resolved sample and matched gene line.
WITH {{warehouse}}, {{expression}}
SELECT * FROM fact_expr
