-- The exact numbers that the policy sketches estimate.
SELECT
    months.region,
    strftime(calendar_date, '%Y-%m') AS loss_month,
    count(claim_id) AS claims,
    count(DISTINCT policy_id) AS policies
FROM (SELECT * FROM (${region_days}) WHERE day(calendar_date) = 1) AS months
LEFT JOIN (${claims_by_region_and_total}) AS losses ON losses.region = months.region
    AND loss_date >= DATE '2024-01-01'
    AND loss_date BETWEEN calendar_date - INTERVAL 11 MONTH AND last_day(calendar_date)
GROUP BY 1, 2
