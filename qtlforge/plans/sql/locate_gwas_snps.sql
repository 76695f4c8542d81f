-- Every GWAS row with a numeric chromosome and position, its own or its rsID's.
WITH {{gwas}}
SELECT * FROM gwas_located
