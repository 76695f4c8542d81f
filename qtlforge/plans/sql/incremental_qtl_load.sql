-- Once every delivery has streamed in, fact_qtl equals the batch load's.
WITH {{warehouse}}
SELECT * FROM fact_qtl
