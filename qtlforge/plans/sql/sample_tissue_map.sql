-- Every matrix sample resolved to a tissue through its repaired labels, or the reason it fails.
WITH h AS (
  SELECT file_path, min(line_no) AS header_line_no FROM gct_lines
  WHERE split_part(line, chr(9), 1) = 'Name' GROUP BY file_path
), cols AS (
  SELECT g.file_path, unnest(string_split(g.line, chr(9))) AS sample_id, generate_subscripts(string_split(g.line, chr(9)), 1) AS k
  FROM gct_lines g JOIN h ON g.file_path = h.file_path AND g.line_no = h.header_line_no
), pairs AS (
  SELECT DISTINCT split_part(file_path, '/', 1) AS source_name, sample_id FROM cols WHERE k >= 3
), t AS (
  SELECT SAMPID AS sample_id,
         coalesce(regexp_replace(SMTS, '^\s+|\s+$', '', 'g'), '') AS smts,
         coalesce(regexp_replace(SMTSD, '^\s+|\s+$', '', 'g'), '') AS smtsd
  FROM sample_attributes
), labels AS (
  SELECT DISTINCT t.sample_id, coalesce(f.smts, t.smts) AS smts, coalesce(f.smtsd, t.smtsd) AS smtsd
  FROM t LEFT JOIN tissue_fixes f ON t.smtsd = f.smtsd_seen
), meta AS (
  SELECT sample_id, count(*) AS n, min(smts) AS smts, min(smtsd) AS smtsd FROM labels GROUP BY sample_id
), tr AS (
  SELECT regexp_replace(SMTS, '^\s+|\s+$', '', 'g') AS smts, regexp_replace(SMTSD, '^\s+|\s+$', '', 'g') AS smtsd
  FROM sample_attributes
), tp AS (
  SELECT DISTINCT coalesce(f.smts, tr.smts) AS smts, coalesce(f.smtsd, tr.smtsd) AS smtsd
  FROM tr LEFT JOIN tissue_fixes f ON tr.smtsd = f.smtsd_seen
), dim AS (
  SELECT row_number() OVER (ORDER BY smts, smtsd) AS tissue_id, smts, smtsd
  FROM tp WHERE smts IS NOT NULL AND smts <> '' AND smtsd IS NOT NULL AND smtsd <> ''
), cand AS (
  SELECT p.source_name, p.sample_id, m.n,
         CASE WHEN m.smtsd = '' THEN (SELECT min(tissue_id) FROM dim WHERE dim.smts = m.smts)
              ELSE (SELECT min(tissue_id) FROM dim WHERE dim.smts = m.smts AND dim.smtsd = m.smtsd) END AS tid
  FROM pairs p LEFT JOIN meta m ON p.sample_id = m.sample_id
)
SELECT source_name, sample_id,
       CAST(CASE WHEN n = 1 THEN tid END AS TINYINT) AS tissue_id,
       CASE WHEN n IS NULL THEN 'no_metadata' WHEN n > 1 THEN 'ambiguous_metadata'
            WHEN tid IS NULL THEN 'no_tissue' ELSE 'ok' END AS status
FROM cand
