-- Every expression fact with gene and tissue attributes.
WITH {{warehouse}}, {{expression}}
SELECT * FROM gene_expression
