-- After the retry of failed samples, fact_expr equals the one-pass load with the fixes.
WITH {{warehouse}}, {{expression}}
SELECT * FROM fact_expr
