-- Autosomal annotation rows whose symbol names a matrix gene, numbered by locus.
WITH h AS (
  SELECT file_path, min(line_no) AS header_line_no FROM gct_lines
  WHERE split_part(line, chr(9), 1) = 'Name' GROUP BY file_path
), d AS (
  SELECT DISTINCT upper(split_part(g.line, chr(9), 2)) AS sym
  FROM gct_lines g JOIN h ON g.file_path = h.file_path AND g.line_no > h.header_line_no
), a AS (
  SELECT DISTINCT ensembl_gene_id AS ensembl_id, hgnc_symbol AS gene_symbol,
         CAST(chromosome_name AS TINYINT) AS chromosome, start_position AS start_pos,
         end_position AS end_pos, gene_biotype
  FROM gene_annotation
  WHERE hgnc_symbol <> '' AND upper(hgnc_symbol) IN (SELECT sym FROM d)
    AND chromosome_name IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16',
                            '17','18','19','20','21','22')
)
SELECT CAST(row_number() OVER (ORDER BY chromosome, start_pos, ensembl_id, gene_symbol) AS INTEGER) AS gene_id,
       ensembl_id, gene_symbol, chromosome, start_pos, end_pos, gene_biotype
FROM a
