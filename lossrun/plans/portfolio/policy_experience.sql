SELECT
    policy_id,
    count(*) AS claims,
    count(*) FILTER (is_open) AS open_claims,
    count(*) FILTER (claim_amount >= 250000) AS large_losses,
    min(loss_date) AS first_loss_date,
    max(loss_date) AS last_loss_date,
    min(gap)::INTEGER AS shortest_gap_days,
    max(gap)::INTEGER AS longest_gap_days,
    sum(total_incurred)::DECIMAL(28, 2) AS total_incurred,
    sum(total_incurred) / nullif((SELECT sum(total_incurred)
        FROM fact_claims), 0) AS share_of_incurred
FROM (
    SELECT *, loss_date - lag(loss_date) OVER (PARTITION BY policy_id ORDER BY loss_date) AS gap
    FROM (${labelled_claims})
)
WHERE policy_id IS NOT NULL
GROUP BY policy_id
