-- The 50 most repeated annotation symbols.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, hgnc_symbol) AS INTEGER) AS rank, hgnc_symbol, count(*) AS n_rows
FROM gene_annotation WHERE hgnc_symbol <> '' GROUP BY hgnc_symbol
ORDER BY rank LIMIT 50
