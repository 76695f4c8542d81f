-- Every cohort of the delivered files, numbered in binary order.
WITH s AS (
  SELECT split_part(file_path, '/', 1) AS source_name FROM qtl_raw
  UNION SELECT split_part(file_path, '/', 1) FROM gct_lines
)
SELECT CAST(row_number() OVER (ORDER BY source_name) AS TINYINT) AS source_id, source_name,
       CAST(NULL AS VARCHAR) AS source_description
FROM s
