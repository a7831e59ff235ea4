WITH numbered AS (
    SELECT
        claim_id,
        row_number() OVER (ORDER BY fraud_risk_score, claim_id) AS number,
        count(*) OVER () AS scored
    FROM fact_claims
    WHERE fraud_risk_score IS NOT NULL
), scenarios AS (
    SELECT *, unnest([5, 10, 15, 20]) AS capacity_pct
    FROM (${claims_by_breakdown}) LEFT JOIN numbered USING (claim_id)
    WHERE breakdown IN (
        'total', 'reporting_delay_days', 'claim_type', 'region', 'risk_band', 'severity_band'
    )
)
SELECT
    capacity_pct,
    breakdown,
    category,
    count(*) AS claims,
    count(*) FILTER (risk_key >= 3) AS high_risk_claims,
    high_risk_claims / claims AS high_risk_share,
    count(*) FILTER (fraud_referral_flag = 1) / claims AS referral_rate,
    count(*) FILTER (selected) AS selected_claims,
    count(*) FILTER (synthetic_fraud_target_flag = 1) AS targets,
    count(*) FILTER (selected AND synthetic_fraud_target_flag = 1) AS captured_targets,
    targets / claims AS base_target_rate,
    captured_targets / nullif(selected_claims, 0) AS review_precision,
    captured_targets / nullif(targets, 0) AS target_recall,
    1 - review_precision AS non_target_review_rate,
    review_precision / nullif(base_target_rate, 0) AS lift_vs_random
FROM (SELECT *, 100 * number > (100 - capacity_pct) * scored AS selected FROM scenarios)
GROUP BY capacity_pct, breakdown, category
