SELECT *, 1 - detected_issues / nullif(raw_rows, 0) AS data_quality_score
FROM (
    SELECT
        DATE '2026-08-31' AS as_of_date,
        count(*) AS claims,
        count(*) FILTER (is_open) AS open_claims,
        count(*) FILTER (claim_status = 'Settled') AS settled_claims,
        sum(claim_amount)::DECIMAL(28, 2) AS total_claim_amount,
        sum(paid_amount)::DECIMAL(28, 2) AS total_paid,
        sum(reserve_amount)::DECIMAL(28, 2) AS outstanding_reserve,
        sum(total_incurred)::DECIMAL(28, 2) AS total_incurred,
        avg(claim_amount) AS average_severity,
        quantile_cont(settlement_days::DOUBLE, 0.5) AS median_settlement_days,
        avg(settlement_days) AS average_settlement_days,
        quantile_cont(settlement_days::DOUBLE, 0.9) AS p90_settlement_days,
        avg(sla_met_flag) AS sla_compliance,
        count(*) FILTER (risk_key >= 3) AS high_risk_claims,
        high_risk_claims / nullif(claims, 0) AS high_risk_rate,
        avg(fraud_referral_flag) AS fraud_referral_rate,
        avg(reopened_flag) AS reopen_rate,
        avg(complaint_flag) AS complaint_rate,
        (${raw_row_count}) AS raw_rows,
        (SELECT count(*) FROM quality_issues) AS detected_issues,
        min(loss_date) AS date_min,
        max(loss_date) AS date_max
    FROM (${labelled_claims})
)
