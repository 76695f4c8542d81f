-- The tissue dimension without the tissues whose broad label is 'Cells'.
WITH {{warehouse}}
SELECT * FROM dim_tissue WHERE tissue_id NOT IN (SELECT tissue_id FROM dim_tissue WHERE smts = 'Cells')
