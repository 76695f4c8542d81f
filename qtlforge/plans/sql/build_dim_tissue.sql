-- Distinct repaired, non-blank tissue pairs numbered in binary order.
WITH t AS (
  SELECT regexp_replace(SMTS, '^\s+|\s+$', '', 'g') AS smts,
         regexp_replace(SMTSD, '^\s+|\s+$', '', 'g') AS smtsd
  FROM sample_attributes
), r AS (
  SELECT DISTINCT coalesce(f.smts, t.smts) AS smts, coalesce(f.smtsd, t.smtsd) AS smtsd
  FROM t LEFT JOIN tissue_fixes f ON t.smtsd = f.smtsd_seen
)
SELECT CAST(row_number() OVER (ORDER BY smts, smtsd) AS TINYINT) AS tissue_id, smts, smtsd
FROM r WHERE smts IS NOT NULL AND smts <> '' AND smtsd IS NOT NULL AND smtsd <> ''
