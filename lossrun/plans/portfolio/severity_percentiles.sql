SELECT
    coalesce(product, 'All') AS product,
    coalesce(claim_type, 'All') AS claim_type,
    count(*) AS claims,
    quantile_cont(claim_amount::DOUBLE, 0.5) AS median_severity,
    quantile_cont(claim_amount::DOUBLE, 0.9) AS p90_severity
FROM (${captioned_claims})
WHERE claim_amount IS NOT NULL
GROUP BY ROLLUP (product, claim_type)
HAVING count(*) > 0
