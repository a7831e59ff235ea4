-- The aggregates by which handlers are compared.
count(*) AS claims,
count(*) FILTER (is_open) AS open_claims,
count(*) / nullif(count(DISTINCT handler_key), 0) AS claims_per_handler,
open_claims / nullif(count(DISTINCT handler_key), 0) AS open_per_handler,
avg(claim_amount) AS average_severity,
avg(settlement_days) AS average_settlement_days,
count(*) FILTER (sla_met_flag = 1) / count(*) AS sla_compliance,
count(*) FILTER (reopened_flag = 1) / count(*) AS reopen_rate,
count(*) FILTER (complaint_flag = 1) / count(*) AS complaint_rate
