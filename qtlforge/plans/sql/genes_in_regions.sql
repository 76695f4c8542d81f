-- Annotated genes overlapping every search region.
SELECT r.region, a.ensembl_gene_id, a.hgnc_symbol, a.gene_biotype, a.start_position, a.end_position
FROM search_regions r JOIN gene_annotation a
  ON a.chromosome_name = CAST(r.chromosome AS VARCHAR) AND a.start_position <= r.end_pos AND a.end_position >= r.start_pos
