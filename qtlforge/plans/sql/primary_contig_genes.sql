-- Annotation rows on primary contigs (names shorter than three characters).
SELECT * FROM gene_annotation WHERE length(chromosome_name) < 3
