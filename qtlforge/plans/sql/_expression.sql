-- fact_expr of the expression load (needs the warehouse expressions).
ex_cols AS (
  SELECT g.file_path, split_part(g.file_path, '/', 1) AS source_name,
         unnest(string_split(g.line, chr(9))) AS sample_id, generate_subscripts(string_split(g.line, chr(9)), 1) AS k
  FROM gct_lines g JOIN wh_headers h ON g.file_path = h.file_path AND g.line_no = h.header_line_no
),
ex_meta AS (
  SELECT sample_id, count(*) AS n, min(smts) AS smts, min(smtsd) AS smtsd
  FROM (SELECT DISTINCT sample_id, coalesce(smts, '') AS smts, coalesce(smtsd, '') AS smtsd FROM wh_labels)
  GROUP BY sample_id
),
ex_map AS (
  SELECT p.source_name, p.sample_id,
         CASE WHEN m.n = 1 THEN
           CASE WHEN m.smtsd = '' THEN (SELECT min(t.tissue_id) FROM dim_tissue t WHERE t.smts = m.smts)
                ELSE (SELECT min(t.tissue_id) FROM dim_tissue t WHERE t.smts = m.smts AND t.smtsd = m.smtsd) END
         END AS tissue_id
  FROM (SELECT DISTINCT source_name, sample_id FROM ex_cols WHERE k >= 3) p LEFT JOIN ex_meta m ON p.sample_id = m.sample_id
),
ex_cells AS (
  SELECT l.file_path, d.gene_id, unnest(string_split(l.line, chr(9))) AS v, generate_subscripts(string_split(l.line, chr(9)), 1) AS k
  FROM wh_gene_lines l JOIN dim_gene d ON split_part(l.name, '.', 1) = d.ensembl_id AND upper(l.description) = upper(d.gene_symbol)
),
fact_expr AS (
  SELECT c.gene_id, CAST(m.tissue_id AS TINYINT) AS tissue_id, s.source_id, col.sample_id, TRY_CAST(c.v AS DOUBLE) AS rpkm
  FROM ex_cells c JOIN ex_cols col ON c.file_path = col.file_path AND c.k = col.k
  JOIN ex_map m ON m.source_name = col.source_name AND m.sample_id = col.sample_id
  JOIN dim_data_source s ON s.source_name = col.source_name
  WHERE c.k >= 3 AND m.tissue_id IS NOT NULL AND isfinite(TRY_CAST(c.v AS DOUBLE))
),
gene_expression AS (
  SELECT f.gene_id, g.gene_symbol, g.chromosome, g.gene_biotype, f.source_id, f.sample_id, f.rpkm, f.tissue_id, t.smts, t.smtsd
  FROM fact_expr f JOIN dim_gene g ON f.gene_id = g.gene_id JOIN dim_tissue t ON f.tissue_id = t.tissue_id
)
