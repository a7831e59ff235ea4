WITH scores AS (
    SELECT
        region, fraud_risk_score AS threshold, count(*) AS claims,
        count(*) FILTER (synthetic_fraud_target_flag = 1) AS targets
    FROM (${claims_by_region_and_total})
    WHERE fraud_risk_score IS NOT NULL
    GROUP BY ALL
)
SELECT
    region,
    threshold,
    (sum(claims) OVER from_the_top)::BIGINT AS selected_claims,
    (sum(targets) OVER from_the_top)::BIGINT AS captured_targets,
    selected_claims / sum(claims) OVER whole AS review_share,
    captured_targets / selected_claims AS review_precision,
    captured_targets / nullif(sum(targets) OVER whole, 0) AS target_recall,
    (selected_claims - captured_targets) / nullif(sum(claims - targets) OVER whole, 0)
        AS non_target_selection_rate
FROM scores
WINDOW whole AS (PARTITION BY region), from_the_top AS (PARTITION BY region ORDER BY threshold DESC)
