WITH ladder AS (
    SELECT
        region, threshold, selected_claims,
        max(selected_claims) OVER (PARTITION BY region) AS scored_claims,
        lag(selected_claims, 1, 0) OVER (PARTITION BY region ORDER BY threshold DESC) AS above
    FROM (${score_threshold_curve})
)
SELECT
    region, capacity_pct, scored_claims, max(threshold) AS cutoff_score,
    min(above) AS claims_above, min(selected_claims) AS claims_at_or_above
FROM (SELECT *, unnest([5, 10, 15, 20]) AS capacity_pct FROM ladder)
WHERE 100 * selected_claims >= capacity_pct * scored_claims
GROUP BY ALL
