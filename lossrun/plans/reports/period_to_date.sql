SELECT
    places.region,
    calendar_date,
    coalesce(sum(losses) FILTER (loss_date = calendar_date), 0)::BIGINT AS claims,
    coalesce(sum(losses) FILTER (month(loss_date) = month(calendar_date)), 0)::BIGINT AS claims_mtd,
    coalesce(sum(losses) FILTER (quarter(loss_date) = quarter(calendar_date)), 0)::BIGINT
        AS claims_qtd,
    coalesce(sum(losses), 0)::BIGINT AS claims_ytd,
    (sum(incurred) FILTER (month(loss_date) = month(calendar_date)))::DECIMAL(28, 2)
        AS incurred_mtd,
    sum(incurred)::DECIMAL(28, 2) AS incurred_ytd
FROM (${region_days}) AS places
LEFT JOIN (${daily_losses}) AS daily ON daily.region = places.region
    AND year(loss_date) = year(calendar_date) AND loss_date <= calendar_date
GROUP BY ALL
