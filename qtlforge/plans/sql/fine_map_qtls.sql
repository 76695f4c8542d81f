-- The 95% credible set of causal variants for every gene with a strong eQTL in a tissue.
WITH {{warehouse}}, {{tested}},
factors AS (
  SELECT *, ln(1 - r) / 2 + r * tstat * tstat / 2 AS lf
  FROM (SELECT *, 0.0225 / (0.0225 + (beta / tstat) * (beta / tstat)) AS r, min(pvalue) OVER g AS least FROM effects
        WINDOW g AS (PARTITION BY source_name, tissue_id, ensembl_id))
  WHERE least < 5e-8
),
shares AS (
  SELECT source_name, tissue_id, ensembl_id, snp_id, e / sum(e) OVER (PARTITION BY source_name, tissue_id, ensembl_id) AS posterior
  FROM (SELECT *, exp(lf - max(lf) OVER (PARTITION BY source_name, tissue_id, ensembl_id)) AS e FROM factors)
)
SELECT source_name, tissue_id, ensembl_id, snp_id, posterior, CAST(set_rank AS INTEGER) AS set_rank
FROM (SELECT *, row_number() OVER o AS set_rank, sum(posterior) OVER o - posterior AS before FROM shares
      WINDOW o AS (PARTITION BY source_name, tissue_id, ensembl_id ORDER BY posterior DESC, snp_id ROWS UNBOUNDED PRECEDING))
WHERE before < 0.95
