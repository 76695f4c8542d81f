-- The warehouse as common table expressions: repaired sample labels, the
-- three dimensions, the association file inventory and fact_qtl.
wh_labels_raw AS (
  SELECT SAMPID AS sample_id,
         regexp_replace(SMTS, '^\s+|\s+$', '', 'g') AS smts,
         regexp_replace(SMTSD, '^\s+|\s+$', '', 'g') AS smtsd
  FROM sample_attributes
),
wh_labels AS (
  SELECT l.sample_id, coalesce(f.smts, l.smts) AS smts, coalesce(f.smtsd, l.smtsd) AS smtsd
  FROM wh_labels_raw l LEFT JOIN tissue_fixes f ON l.smtsd = f.smtsd_seen
),
dim_tissue AS (
  SELECT CAST(row_number() OVER (ORDER BY smts, smtsd) AS TINYINT) AS tissue_id, smts, smtsd
  FROM (SELECT DISTINCT smts, smtsd FROM wh_labels WHERE smts <> '' AND smtsd <> '')
),
wh_headers AS (
  SELECT file_path, min(line_no) AS header_line_no FROM gct_lines
  WHERE split_part(line, chr(9), 1) = 'Name' GROUP BY file_path
),
wh_gene_lines AS (
  SELECT g.file_path, g.line_no, g.line, split_part(g.line, chr(9), 1) AS name,
         split_part(g.line, chr(9), 2) AS description
  FROM gct_lines g JOIN wh_headers h ON g.file_path = h.file_path AND g.line_no > h.header_line_no
),
dim_gene AS (
  SELECT CAST(row_number() OVER (ORDER BY chromosome, start_pos, ensembl_id, gene_symbol) AS INTEGER) AS gene_id, *
  FROM (
    SELECT DISTINCT ensembl_gene_id AS ensembl_id, hgnc_symbol AS gene_symbol,
           CAST(chromosome_name AS TINYINT) AS chromosome, start_position AS start_pos,
           end_position AS end_pos, gene_biotype
    FROM gene_annotation
    WHERE hgnc_symbol <> '' AND upper(hgnc_symbol) IN (SELECT upper(description) FROM wh_gene_lines)
      AND chromosome_name IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16',
                              '17','18','19','20','21','22')
  )
),
dim_data_source AS (
  SELECT CAST(row_number() OVER (ORDER BY source_name) AS TINYINT) AS source_id, source_name
  FROM (SELECT split_part(file_path, '/', 1) AS source_name FROM qtl_raw
        UNION SELECT split_part(file_path, '/', 1) FROM gct_lines)
),
wh_deliveries AS (
  SELECT file_path, delivered_at, count(*) AS n_rows FROM qtl_raw
  WHERE contains(regexp_extract(file_path, '[^/]*$'), 'eQTLs.txt') GROUP BY file_path, delivered_at
),
wh_file_keys AS (
  SELECT file_path, left(replace(CASE WHEN length(name) > 23 THEN left(name, length(name) - 23) ELSE '' END, '_', ' '), 16) AS tissue_key
  FROM (SELECT DISTINCT file_path, regexp_extract(file_path, '[^/]*$') AS name FROM wh_deliveries)
),
wh_file_match AS (
  SELECT k.file_path, k.tissue_key, count(DISTINCT t.tissue_id) AS n_matches, min(t.tissue_id) AS tid
  FROM wh_file_keys k LEFT JOIN dim_tissue t ON contains(replace(left(t.smtsd, 18), ' - ', ' '), k.tissue_key)
  GROUP BY k.file_path, k.tissue_key
),
qtl_inventory AS (
  SELECT d.file_path, d.delivered_at, d.n_rows, m.tissue_key, CAST(m.n_matches AS INTEGER) AS n_matches,
         CAST(CASE WHEN m.n_matches = 1 THEN m.tid END AS TINYINT) AS tissue_id,
         split_part(d.file_path, '/', 1) AS source_name, s.source_id
  FROM wh_deliveries d JOIN wh_file_match m ON d.file_path = m.file_path
  LEFT JOIN dim_data_source s ON s.source_name = split_part(d.file_path, '/', 1)
),
qtl_inv AS (
  SELECT *, CASE WHEN tissue_id IS NOT NULL
                 THEN delivered_at = max(delivered_at) OVER (PARTITION BY source_name, tissue_id) END AS is_latest
  FROM qtl_inventory
),
wh_considered AS (
  SELECT r.*, i.n_matches, i.tissue_id, i.source_id,
         len(string_split(r.snp_id, '_')) = 5
         AND split_part(r.snp_id, '_', 1) IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15',
                                              '16','17','18','19','20','21','22')
         AND regexp_full_match(split_part(r.snp_id, '_', 2), '[0-9]+')
         AND coalesce(TRY_CAST(split_part(r.snp_id, '_', 2) AS HUGEINT) <= 2147483647, false) AS variant_ok
  FROM qtl_raw r JOIN qtl_inv i ON r.file_path = i.file_path AND r.delivered_at = i.delivered_at
  WHERE i.is_latest OR i.tissue_id IS NULL
),
fact_qtl AS (
  SELECT g.gene_id, c.tissue_id, CAST(split_part(c.snp_id, '_', 1) AS TINYINT) AS chromosome,
         CAST(split_part(c.snp_id, '_', 2) AS INTEGER) AS build_37_pos,
         split_part(c.snp_id, '_', 3) AS A1, split_part(c.snp_id, '_', 4) AS A2,
         c.beta, c.tstat, c.pvalue, c.source_id
  FROM wh_considered c JOIN dim_gene g ON g.ensembl_id = split_part(c.ensembl_id, '.', 1)
  WHERE c.tissue_id IS NOT NULL AND c.pvalue < 0.1 AND c.variant_ok
)
