WITH figures AS (
    SELECT
        region,
        claim_type,
        count(*) FILTER (NOT is_current) AS claims_prior,
        count(*) FILTER (is_current) AS claims_current,
        avg(claim_amount) FILTER (NOT is_current) AS severity_prior,
        avg(claim_amount) FILTER (is_current) AS severity_current
    FROM (${comparable_claims})
    WHERE claim_amount IS NOT NULL
    GROUP BY region, ROLLUP (claim_type)
)
SELECT
    own.*,
    (own.claims_current / whole.claims_current - own.claims_prior / whole.claims_prior)
        * coalesce(own.severity_prior, own.severity_current) AS mix_effect,
    own.claims_current / whole.claims_current
        * coalesce(own.severity_current - own.severity_prior, 0)
        AS size_effect,
    whole.severity_current / nullif(whole.severity_prior, 0) - 1 AS region_change
FROM figures AS own JOIN figures AS whole USING (region)
WHERE own.claim_type IS NOT NULL AND whole.claim_type IS NULL
    AND whole.claims_prior > 0 AND whole.claims_current > 0
