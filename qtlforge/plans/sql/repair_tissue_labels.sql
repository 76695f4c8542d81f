-- Each sample's broad and detailed tissue label after trimming and the fixes.
WITH t AS (
  SELECT SAMPID AS sample_id,
         coalesce(regexp_replace(SMTS, '^\s+|\s+$', '', 'g'), '') AS smts,
         coalesce(regexp_replace(SMTSD, '^\s+|\s+$', '', 'g'), '') AS smtsd
  FROM sample_attributes
)
SELECT DISTINCT t.sample_id, coalesce(f.smts, t.smts) AS smts, coalesce(f.smtsd, t.smtsd) AS smtsd
FROM t LEFT JOIN tissue_fixes f ON t.smtsd = f.smtsd_seen
