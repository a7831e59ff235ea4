WITH named AS (
    SELECT
        if(grouping(issue_type) = 1, 'total', 'issue_type') AS breakdown,
        coalesce(issue_type, 'All') AS category, claim_id, count(*) AS entries
    FROM quality_issues
    GROUP BY GROUPING SETS ((claim_id), (claim_id, issue_type))
)
SELECT
    breakdown,
    category,
    sum(entries)::BIGINT AS issues,
    coalesce(sum(entries) FILTER (loss_date IS NULL), 0)::BIGINT AS unloaded_issues,
    count(loss_date) AS affected_claims,
    sum(total_incurred)::DECIMAL(28, 2) AS affected_incurred,
    affected_incurred / nullif((SELECT sum(total_incurred) FROM fact_claims), 0) AS incurred_share,
    (sum(reserve_amount) FILTER (is_open))::DECIMAL(28, 2) AS open_reserve,
    avg(risk_rank_percentile) AS average_risk_percentile,
    count(*) FILTER (10 * risk_position > 9 * (SELECT count(fraud_risk_score) FROM fact_claims))
        AS selected_claims
FROM named
LEFT JOIN (${labelled_claims}) USING (claim_id)
LEFT JOIN (${risk_percentile}) USING (claim_id)
GROUP BY breakdown, category
