WITH incoming AS MATERIALIZED (${clean_fact_build}),
verified AS MATERIALIZED (${extract_validation}),
issues AS (
    SELECT claim_id, count(*) AS issues
    FROM (SELECT claim_id FROM quality_issues UNION ALL SELECT claim_id FROM verified WHERE confirmed)
    GROUP BY claim_id
), claims AS (
    SELECT
        strftime(stored.loss_date, '%Y-%m') AS old_month,
        coalesce(stored.total_incurred, 0) AS old_cost,
        incoming.claim_id IS NOT NULL AS loaded,
        strftime(if(loaded, incoming.loss_date, stored.loss_date), '%Y-%m') AS new_month,
        coalesce(if(loaded, incoming.total_incurred, stored.total_incurred), 0) AS new_cost,
        coalesce(issues, 0) AS issues
    FROM fact_claims AS stored FULL JOIN incoming USING (claim_id) LEFT JOIN issues USING (claim_id)
), placed AS (
    SELECT
        *,
        old_month IS NOT DISTINCT FROM loss_month AS opens,
        new_month = loss_month AS closes,
        old_month IS NULL AS is_new
    FROM (SELECT *, unnest(list_distinct([old_month, new_month])) AS loss_month FROM claims)
)
SELECT
    loss_month,
    count(*) FILTER (opens) AS opening_claims,
    count(*) FILTER (is_new) AS new_claims,
    count(*) FILTER (loaded AND opens AND closes) AS restated_claims,
    count(*) FILTER (NOT opens AND NOT is_new) AS moved_in_claims,
    count(*) FILTER (NOT closes) AS moved_out_claims,
    count(*) FILTER (closes) AS closing_claims,
    sum(if(opens, old_cost, 0))::DECIMAL(28, 2) AS opening_incurred,
    sum(if(is_new, new_cost, 0))::DECIMAL(28, 2) AS new_incurred,
    sum(if(opens AND closes, new_cost - old_cost, 0))::DECIMAL(28, 2) AS restated_change,
    sum(if(NOT opens AND NOT is_new, new_cost, 0))::DECIMAL(28, 2) AS moved_in_incurred,
    sum(if(NOT closes, old_cost, 0))::DECIMAL(28, 2) AS moved_out_incurred,
    sum(if(closes, new_cost, 0))::DECIMAL(28, 2) AS closing_incurred,
    sum(if(closes, issues, 0))::BIGINT AS closing_issues
FROM placed
GROUP BY loss_month
