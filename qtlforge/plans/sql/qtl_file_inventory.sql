-- Every association file delivery with its row count and tissue match.
WITH {{warehouse}}
SELECT file_path, delivered_at, n_rows, tissue_key, n_matches, tissue_id, is_latest FROM qtl_inv
