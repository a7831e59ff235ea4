SELECT
    claim_id,
    least(0.72, greatest(0.006, 1 / (1 + exp(-z)))) AS propensity,
    round(least(99.8, greatest(1, 100 / (1 + exp(-z - 1.6)))), 1)::DECIMAL(5, 2) AS rule_score
FROM (
    SELECT claim_id, (
        -3.35 + 0.115 * coalesce(reporting_delay_days, 0) + 0.31 * least(prior_claims_count, 4)
        + CASE folded_claim_type WHEN 'theft' THEN 0.72 WHEN 'fire' THEN 0.35 ELSE 0 END
        + if(claim_amount >= 250000, 0.43, 0)
        + if(folded_channel IN ('digital', 'direct'), 0.28, 0)
        + if(policy_tenure_months < 9, 0.37, 0)
        + if(folded_region IN ('aldermark', 'kirravale-tessock', 'kvt'), 0.22, 0)
    )::DOUBLE AS z
    FROM (${latest_messages})
    JOIN (${lifecycle_as_of}) USING (claim_id)
    JOIN (${prior_claims}) USING (claim_id)
)
