-- Every versioned gene id of the association files and matrices with its unversioned key.
WITH h AS (
  SELECT file_path, min(line_no) AS header_line_no FROM gct_lines
  WHERE split_part(line, chr(9), 1) = 'Name' GROUP BY file_path
), ids AS (
  SELECT ensembl_id AS raw_id FROM qtl_raw
  UNION SELECT split_part(g.line, chr(9), 1)
  FROM gct_lines g JOIN h ON g.file_path = h.file_path AND g.line_no > h.header_line_no
)
SELECT raw_id, split_part(raw_id, '.', 1) AS gene_key FROM ids
