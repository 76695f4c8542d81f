-- Long (gene, sample, rpkm) rows of every matrix line after its header.
WITH {{warehouse}},
cols AS (
  SELECT g.file_path, unnest(string_split(g.line, chr(9))) AS sample_id,
         generate_subscripts(string_split(g.line, chr(9)), 1) AS k
  FROM gct_lines g JOIN wh_headers h ON g.file_path = h.file_path AND g.line_no = h.header_line_no
),
cells AS (
  SELECT file_path, name, description, unnest(string_split(line, chr(9))) AS v,
         generate_subscripts(string_split(line, chr(9)), 1) AS k
  FROM wh_gene_lines
)
SELECT c.file_path, c.name AS ensembl_id, c.description AS gene_symbol, s.sample_id, TRY_CAST(c.v AS DOUBLE) AS rpkm
FROM cells c JOIN cols s ON c.file_path = s.file_path AND c.k = s.k
WHERE c.k >= 3
