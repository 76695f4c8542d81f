-- The tissue dimension in key order.
WITH {{warehouse}}
SELECT * FROM dim_tissue ORDER BY tissue_id
