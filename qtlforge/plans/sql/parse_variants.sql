-- Every distinct variant id parsed into chromosome, position and alleles, or the failed check.
WITH v AS (
  SELECT DISTINCT snp_id, len(string_split(snp_id, '_')) AS nf,
         split_part(snp_id, '_', 1) AS f1, split_part(snp_id, '_', 2) AS f2,
         split_part(snp_id, '_', 3) AS f3, split_part(snp_id, '_', 4) AS f4
  FROM qtl_raw
), r AS (
  SELECT *, CASE WHEN nf <> 5 THEN 'field_count'
                 WHEN f1 NOT IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16',
                                 '17','18','19','20','21','22') THEN 'chromosome'
                 WHEN NOT regexp_full_match(f2, '[0-9]+') OR TRY_CAST(f2 AS HUGEINT) > 2147483647 THEN 'position'
            END AS reason
  FROM v
)
SELECT snp_id, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN CAST(f1 AS TINYINT) END AS chromosome,
       CASE WHEN reason IS NULL THEN CAST(f2 AS INTEGER) END AS build_37_pos,
       CASE WHEN reason IS NULL THEN f3 END AS A1,
       CASE WHEN reason IS NULL THEN f4 END AS A2,
       reason
FROM r
