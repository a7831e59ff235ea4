WITH dated AS (
    SELECT paid_amount, total_incurred, unnest([
        {date_role: 'loss', day: loss_date},
        {date_role: 'report', day: report_date},
        {date_role: 'settlement', day: settlement_date}
    ], recursive := true)
    FROM fact_claims
), months AS (
    SELECT date_role, last_day(unnest(
        generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH)
    )) AS month_end
    FROM dated
    GROUP BY date_role
)
SELECT
    date_role,
    strftime(month_end, '%Y-%m') AS year_month,
    count(*) FILTER (back = 0) AS claims,
    (sum(paid_amount) FILTER (back = 0))::DECIMAL(28, 2) AS total_paid,
    (sum(total_incurred) FILTER (back = 0))::DECIMAL(28, 2) AS total_incurred,
    claims / nullif(count(*) FILTER (back = 12), 0) - 1 AS claims_yoy,
    count(*) FILTER (year(day) = year(month_end)) AS claims_ytd,
    (sum(total_incurred) FILTER (back < 12))::DECIMAL(28, 2) AS rolling_12m_incurred
FROM (
    SELECT *, date_diff('month', day, month_end) AS back
    FROM months JOIN dated USING (date_role)
    WHERE day <= month_end
)
GROUP BY date_role, month_end
UNION ALL
SELECT
    date_role, '(Blank)', count(*), sum(paid_amount)::DECIMAL(28, 2),
    sum(total_incurred)::DECIMAL(28, 2), NULL, NULL, NULL
FROM dated
WHERE day IS NULL
GROUP BY date_role
