-- For every ordered pair of tissues, how many of one's eQTLs act in the other of the same source.
WITH {{warehouse}}, {{tested}}
SELECT a.tissue_id, b.tissue_id AS other_tissue_id, count(*) AS n_tested, count(*) FILTER (a.beta * b.beta > 0) AS n_same_sign,
       count(*) FILTER (a.beta * b.beta > 0 AND b.pvalue < 0.05) AS n_replicated,
       greatest(0.0, 1 - 2.0 * count(*) FILTER (b.pvalue > 0.5) / count(*)) AS shared_fraction
FROM egenes e
JOIN effects a ON a.source_name = e.source_name AND a.tissue_id = e.tissue_id AND a.ensembl_id = e.ensembl_id AND a.snp_id = e.top_snp_id
JOIN effects b ON b.source_name = a.source_name AND b.ensembl_id = a.ensembl_id AND b.snp_id = a.snp_id AND b.tissue_id <> a.tissue_id
WHERE e.qvalue <= 0.05
GROUP BY a.tissue_id, b.tissue_id
