SELECT claim_id, risk_position, risk_rank_percentile, risk_rank
FROM fact_claims
LEFT JOIN (
    SELECT
        claim_id,
        row_number() OVER (ORDER BY fraud_risk_score, claim_id) AS risk_position,
        count(*) OVER () AS scored,
        (2000000 * risk_position + scored) // (2 * scored) / 1e6 AS risk_rank_percentile,
        percent_rank() OVER (ORDER BY fraud_risk_score DESC, claim_id) AS risk_rank
    FROM fact_claims
    WHERE fraud_risk_score IS NOT NULL
) USING (claim_id)
