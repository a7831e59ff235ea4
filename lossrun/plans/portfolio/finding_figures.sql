-- The management findings without their wording.
WITH claims AS (${labelled_claims}), candidates (finding, subject, figure, second_figure) AS (
    SELECT 'exposure_leader', claim_type, sum(total_incurred)::DOUBLE,
        sum(total_incurred) / nullif((SELECT sum(total_incurred) FROM fact_claims), 0)
    FROM claims WHERE claim_type IS NOT NULL GROUP BY claim_type
    UNION ALL
    SELECT 'severity_change', region,
        avg(claim_amount) FILTER (loss_month BETWEEN '2026-01' AND '2026-08')
            / nullif(avg(claim_amount) FILTER (loss_month BETWEEN '2025-01' AND '2025-08'), 0) - 1,
        NULL
    FROM claims WHERE region IS NOT NULL GROUP BY region
    UNION ALL
    SELECT 'aged_reserve', NULL,
        count(*) FILTER (open_claim_age_days >= 30) / nullif(count(*), 0),
        coalesce(sum(reserve_amount) FILTER (open_claim_age_days >= 30), 0)
            / nullif(sum(reserve_amount), 0)
    FROM claims WHERE is_open
    UNION ALL
    SELECT 'weakest_sla_stage', claim_status, avg(sla_met_flag), NULL
    FROM claims WHERE is_open GROUP BY claim_status HAVING count(*) >= 250
    UNION ALL
    SELECT 'risk_hotspot', region, count(*) FILTER (risk_key >= 3) / count(*), NULL
    FROM claims WHERE region IS NOT NULL GROUP BY region
    UNION ALL
    SELECT 'settlement_gap', product, median(settlement_days), min(median(settlement_days)) OVER ()
    FROM claims WHERE product IS NOT NULL GROUP BY product
    UNION ALL
    SELECT 'complaints_by_sla', NULL,
        coalesce(avg(complaint_flag) FILTER (sla_met_flag = 0), 0),
        coalesce(avg(complaint_flag) FILTER (sla_met_flag = 1), 0)
    FROM claims
    UNION ALL
    SELECT 'review_lift', NULL, lift_vs_random, review_precision
    FROM (${review_capacity_scenarios}) WHERE capacity_pct = 10
)
SELECT * FROM candidates
WHERE figure IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY finding ORDER BY if(finding = 'weakest_sla_stage', figure, -figure), subject
) = 1
