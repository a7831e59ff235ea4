SELECT
    capacity_pct,
    count(*) FILTER (selected_for_review = 1) AS selected_claims,
    count(*) FILTER (selected_for_review = 1 AND is_target) AS captured_targets,
    captured_targets / nullif(selected_claims, 0) AS review_precision,
    captured_targets / nullif(count(*) FILTER (is_target), 0) AS synthetic_target_recall,
    1 - review_precision AS non_target_review_rate,
    review_precision * count(claim_id) / nullif(count(*) FILTER (is_target), 0) AS lift_vs_random
FROM (SELECT unnest([5, 10, 15, 20]) AS capacity_pct)
LEFT JOIN (SELECT *, synthetic_fraud_target_flag = 1 AS is_target FROM (${investigation_queue}))
    USING (capacity_pct)
GROUP BY capacity_pct
