-- Once every matrix line has streamed in, fact_expr equals the batch load's.
WITH {{warehouse}}, {{expression}}
SELECT * FROM fact_expr
