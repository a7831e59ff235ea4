SELECT
    *,
    lag(claims, 12) OVER in_order AS claims_prior_year,
    lag(total_incurred, 12) OVER in_order AS incurred_prior_year,
    (sum(claims) OVER (in_order ROWS 11 PRECEDING))::BIGINT AS rolling_12m_claims,
    (sum(total_incurred) OVER (in_order ROWS 11 PRECEDING))::DECIMAL(28, 2) AS rolling_12m_incurred
FROM (
    SELECT
        year(loss_date)::INTEGER AS loss_year,
        month(loss_date)::INTEGER AS loss_month,
        count(*) AS claims,
        sum(total_incurred)::DECIMAL(28, 2) AS total_incurred,
        avg(claim_amount) AS average_severity,
        avg(settlement_days) AS average_settlement_days,
        avg(sla_met_flag) AS sla_compliance
    FROM fact_claims
    GROUP BY ALL
)
WINDOW in_order AS (ORDER BY loss_year, loss_month)
