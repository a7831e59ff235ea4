WITH figures AS (
    SELECT
        is_current, breakdown, category, series,
        sum(total_incurred)::DOUBLE AS "Total Incurred",
        avg(claim_amount) AS "Average Severity",
        avg(settlement_days) AS "Settlement Days",
        count(*) FILTER (sla_met_flag = 1) / count(*) AS "SLA Compliance",
        count(*) FILTER (fraud_referral_flag = 1) / count(*) AS "Fraud Referral Rate"
    FROM (
        SELECT true AS is_current, * FROM (${claims_by_breakdown})
        UNION ALL SELECT false, * FROM (${prior_claims_by_breakdown})
    )
    WHERE breakdown IN (
        'total', 'month', 'product', 'region', 'channel', 'severity_band', 'product_claim_type'
    )
    GROUP BY ALL
), metrics AS (
    SELECT * FROM figures UNPIVOT INCLUDE NULLS (
        figure FOR metric IN (COLUMNS(* EXCLUDE (is_current, breakdown, category, series)))
    )
)
SELECT
    metric, breakdown, category, series,
    max(figure) FILTER (is_current) AS metric_value,
    max(figure) FILTER (NOT is_current) AS prior_value,
    coalesce(metric_value, 0) / nullif(prior_value, 0) - 1 AS yoy
FROM metrics
GROUP BY metric, breakdown, category, series
HAVING bool_or(is_current)
