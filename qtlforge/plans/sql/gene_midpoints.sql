-- Every dimension gene's midpoint and rounded arc-node position.
WITH {{warehouse}}
SELECT gene_id, gene_symbol, chromosome, (start_pos + end_pos) / 2.0 AS gene_midpoint,
       CAST(floor((start_pos + end_pos) / 2.0 + 0.5) AS BIGINT) AS gene_node
FROM dim_gene
