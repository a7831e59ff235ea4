SELECT claim_id, policy_id, loss_date, if(
    policy_id IS NULL,
    0,
    least(6, row_number() OVER (PARTITION BY policy_id ORDER BY loss_date NULLS LAST, claim_id) - 1)
)::INTEGER AS prior_claims_count
FROM (${latest_messages})
