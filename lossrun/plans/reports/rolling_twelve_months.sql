WITH windows AS (
    SELECT region, calendar_date, greatest(DATE '2024-01-01', if(
        calendar_date = last_day(calendar_date),
        date_trunc('month', calendar_date) - INTERVAL 11 MONTH,
        calendar_date - INTERVAL 1 YEAR + INTERVAL 1 DAY
    )::DATE) AS window_start
    FROM (${region_days})
)
SELECT
    windows.*,
    coalesce(sum(losses), 0)::BIGINT AS rolling_12m_claims,
    sum(incurred)::DECIMAL(28, 2) AS rolling_12m_incurred
FROM windows
LEFT JOIN (${daily_losses}) AS daily
    ON daily.region = windows.region AND loss_date BETWEEN window_start AND calendar_date
GROUP BY ALL
