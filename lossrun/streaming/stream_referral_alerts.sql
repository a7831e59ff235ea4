SELECT
    claim_id, message_id, fraud_risk_score, claim_amount,
    if(fraud_risk_score >= 70, 'score', 'large_loss') AS reason
FROM claim_feed
WHERE fraud_risk_score >= 70 OR fraud_risk_score >= 58 AND claim_amount >= 250000
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY message_id) = 1
