SELECT
    dates.*, keys.* EXCLUDE (claim_id),
    message.policy_id, handler_key, supplier_key, claim_amount, approved_amount, paid_amount,
    policy_tenure_months, message.fraud_risk_score,
    claim_complexity, prior_claims_count, sla_target_days, sla_met_flag,
    reserve_amount, total_incurred, review_priority, fraud_referral_flag
FROM (${latest_messages}) AS message
JOIN (${lifecycle_as_of}) AS dates USING (claim_id)
JOIN (${dimension_key_lookup}) AS keys USING (claim_id)
JOIN (${severity_and_complexity}) USING (claim_id)
JOIN (${prior_claims}) USING (claim_id)
JOIN (${sla_outcome}) USING (claim_id)
JOIN (${case_reserves}) USING (claim_id)
JOIN (${risk_triage}) USING (claim_id)
