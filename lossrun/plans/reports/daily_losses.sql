-- The claims and incurred cost of each region group on each day of the calendar that has any.
SELECT region, loss_date, count(*) AS losses, sum(total_incurred) AS incurred
FROM (${claims_by_region_and_total})
WHERE loss_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-31'
GROUP BY ALL
