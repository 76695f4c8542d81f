-- Every chromosome label of the uploads and SNP positions in both forms.
WITH l AS (
  SELECT chr AS label FROM gwas_stats WHERE chr IS NOT NULL
  UNION SELECT chrom FROM snp_positions WHERE chrom IS NOT NULL
), b AS (
  SELECT label, CASE WHEN starts_with(label, 'chr') THEN substr(label, 4) ELSE label END AS bare FROM l
)
SELECT label, bare, 'chr' || bare AS prefixed,
       CASE WHEN bare IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16',
                          '17','18','19','20','21','22') THEN CAST(bare AS INTEGER) END AS chromosome
FROM b
