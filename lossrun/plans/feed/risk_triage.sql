SELECT
    claim_id,
    score AS fraud_risk_score,
    CASE
        WHEN score <= 30 THEN 'Low' WHEN score <= 55 THEN 'Moderate'
        WHEN score <= 75 THEN 'High' WHEN score > 75 THEN 'Critical'
    END AS risk_band,
    CASE
        WHEN score <= 55 THEN 'Routine' WHEN score <= 70 THEN 'Monitor'
        WHEN score <= 85 THEN 'Priority' WHEN score > 85 THEN 'Immediate'
    END AS review_priority,
    if(score >= 70 OR score >= 58 AND claim_amount >= 250000, 1, 0) AS fraud_referral_flag
FROM (SELECT claim_id, claim_amount, fraud_risk_score AS score FROM (${latest_messages}))
