SELECT
    handler_key,
    handler AS handler_name,
    team AS team_name,
    count(*) AS claims_handled,
    count(*) FILTER (open_status_flag = 1) AS open_workload,
    avg(claim_amount) AS average_claim_value,
    avg(settlement_days) AS settlement_days,
    avg(sla_met_flag) AS sla_compliance,
    avg(reopened_flag) AS reopen_rate,
    avg(complaint_flag) AS complaint_rate
FROM fact_claims JOIN dim_handler USING (handler_key) JOIN dim_status USING (status_key)
GROUP BY ALL
