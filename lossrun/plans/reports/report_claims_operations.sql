SELECT
    breakdown,
    category,
    count(*) AS claims,
    count(*) FILTER (is_open) AS open_claims,
    count(*) FILTER (is_open AND open_claim_age_days >= 30) AS open_30_plus,
    count(*) FILTER (is_open AND open_claim_age_days >= 60) AS open_60_plus,
    avg(open_claim_age_days) FILTER (is_open) AS average_open_age,
    count(*) FILTER (claim_status = 'Awaiting Documents') AS awaiting_documents,
    count(*) FILTER (claim_status = 'Awaiting Supplier') AS awaiting_supplier,
    count(*) FILTER (sla_met_flag = 1) / count(*) AS sla_compliance,
    avg(settlement_days) AS average_settlement_days,
    quantile_cont(settlement_days::DOUBLE, 0.5) AS median_settlement_days,
    quantile_cont(settlement_days::DOUBLE, 0.9) AS p90_settlement_days
FROM (${claims_by_breakdown})
WHERE breakdown IN ('total', 'month', 'claim_complexity', 'stage_group', 'claim_status')
GROUP BY breakdown, category
