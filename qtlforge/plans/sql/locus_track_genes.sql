-- Protein-coding annotation rows overlapping every gene's eQTL extent.
WITH {{warehouse}}, {{gene_qtls}},
ext AS (
  SELECT gene_symbol, chromosome, min(build_37_pos) AS extent_start, max(build_37_pos) AS extent_end
  FROM gene_qtls GROUP BY gene_symbol, chromosome
)
SELECT e.gene_symbol, e.chromosome, e.extent_start, e.extent_end, a.ensembl_gene_id, a.hgnc_symbol, a.start_position, a.end_position
FROM ext e JOIN gene_annotation a
  ON a.gene_biotype = 'protein_coding' AND a.chromosome_name = CAST(e.chromosome AS VARCHAR)
 AND a.start_position <= e.extent_end AND a.end_position >= e.extent_start
