SELECT
    region,
    team,
    count(*) FILTER (is_open) AS open_claims,
    count(*) FILTER (is_open AND open_claim_age_days >= 30) AS open_30_plus,
    count(*) FILTER (is_open AND open_claim_age_days >= 60) AS open_60_plus,
    avg(open_claim_age_days) FILTER (is_open) AS average_open_age,
    open_30_plus / nullif(open_claims, 0) AS backlog_share,
    count(*) FILTER (claim_status = 'Awaiting Documents') AS awaiting_documents,
    count(*) FILTER (claim_status = 'Awaiting Supplier') AS awaiting_supplier,
    count(*) FILTER (claim_status = 'Under Investigation') AS under_investigation,
    sum(reserve_amount) / nullif(open_claims, 0) AS reserve_per_open_claim,
    coalesce(sum(reserve_amount) FILTER (is_open AND open_claim_age_days >= 30), 0)
        / nullif(sum(reserve_amount) FILTER (is_open), 0) AS aged_reserve_share
FROM (${captioned_claims})
GROUP BY region, team
