WITH figures AS (
    SELECT
        breakdown,
        category,
        sum(total_incurred)::DECIMAL(28, 2) AS total_incurred,
        sum(paid_amount)::DECIMAL(28, 2) AS total_paid,
        sum(reserve_amount)::DECIMAL(28, 2) AS outstanding_reserve,
        avg(claim_amount) AS average_severity,
        count(*) / nullif(count(DISTINCT policy_id), 0) AS claims_per_policy,
        count(*) FILTER (claim_amount >= 250000) AS large_loss_count,
        (sum(total_incurred) FILTER (claim_amount >= 250000))::DECIMAL(28, 2) AS large_loss_exposure
    FROM (${claims_by_breakdown})
    WHERE breakdown IN ('total', 'month', 'claim_type', 'product', 'region', 'severity_band')
    GROUP BY breakdown, category
), earlier AS (
    SELECT breakdown, category, sum(total_incurred)::DECIMAL(28, 2) AS incurred_prior_year
    FROM (${prior_claims_by_breakdown})
    GROUP BY breakdown, category
)
SELECT *, coalesce(total_incurred, 0) / nullif(incurred_prior_year, 0) - 1 AS incurred_yoy
FROM figures LEFT JOIN earlier USING (breakdown, category)
