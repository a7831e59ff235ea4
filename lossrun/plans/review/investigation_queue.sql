SELECT
    capacity_pct, claim_id, fraud_risk_score, queue_position, synthetic_fraud_target_flag,
    (queue_position <= (portfolio * capacity_pct + 99) // 100)::INTEGER AS selected_for_review
FROM (
    SELECT *, unnest([5, 10, 15, 20]) AS capacity_pct
    FROM (
        SELECT
            *,
            row_number() OVER (
                ORDER BY fraud_risk_score DESC NULLS LAST, claim_amount DESC NULLS LAST, claim_id
            ) AS queue_position,
            count(*) OVER () AS portfolio
        FROM fact_claims
    )
)
