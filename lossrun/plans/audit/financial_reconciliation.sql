SELECT
    coalesce(ingestion_batch, '(Blank)') AS ingestion_batch,
    count(*) AS claims,
    count(*) - count(difference) AS unchecked_claims,
    count(*) FILTER (abs(difference) > 0.011) AS mismatched_claims,
    sum(difference)::DECIMAL(28, 2) AS net_difference,
    max(abs(difference))::DECIMAL(28, 2) AS largest_difference,
    first(claim_id ORDER BY abs(difference) DESC, claim_id) FILTER (abs(difference) > 0.011)
        AS worst_claim_id,
    mismatched_claims = 0 AS reconciled
FROM (
    SELECT *, total_incurred::DECIMAL(28, 2) - paid_amount - reserve_amount AS difference
    FROM fact_claims
)
GROUP BY 1
