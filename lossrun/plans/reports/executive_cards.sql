-- The aggregates on the executive page's cards.
count(*) AS claims,
sum(total_incurred)::DECIMAL(28, 2) AS total_incurred,
sum(paid_amount)::DECIMAL(28, 2) AS total_paid,
sum(reserve_amount)::DECIMAL(28, 2) AS outstanding_reserve,
avg(claim_amount) AS average_severity,
avg(settlement_days) AS average_settlement_days,
count(*) FILTER (sla_met_flag = 1) / count(*) AS sla_compliance,
count(*) FILTER (risk_key >= 3) AS high_risk_claims
