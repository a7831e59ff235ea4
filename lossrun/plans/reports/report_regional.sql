SELECT
    breakdown,
    category,
    max(latitude) FILTER (breakdown = 'region') AS latitude,
    max(longitude) FILTER (breakdown = 'region') AS longitude,
    count(*) AS claims,
    sum(total_incurred)::DECIMAL(28, 2) AS total_incurred,
    avg(claim_amount) AS average_severity,
    avg(settlement_days) AS average_settlement_days,
    count(*) FILTER (sla_met_flag = 1) / count(*) AS sla_compliance,
    count(*) FILTER (fraud_referral_flag = 1) / count(*) AS referral_rate,
    count(*) FILTER (risk_key >= 3) AS high_risk_claims,
    (sum(total_incurred) FILTER (claim_amount >= 250000))::DECIMAL(28, 2) AS large_loss_exposure
FROM (${claims_by_breakdown})
WHERE breakdown IN ('total', 'region')
GROUP BY breakdown, category
