-- Raw tissue label pairs of the sample sheets with their sample counts.
SELECT SMTS AS smts, SMTSD AS smtsd, count(DISTINCT SAMPID) AS n_samples FROM sample_attributes GROUP BY SMTS, SMTSD
