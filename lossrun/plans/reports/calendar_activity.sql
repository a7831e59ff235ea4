SELECT
    calendar_date,
    strftime(calendar_date, '%Y%m%d')::INTEGER AS date_key,
    year(calendar_date)::INTEGER AS calendar_year,
    'Q' || quarter(calendar_date) AS calendar_quarter,
    month(calendar_date)::INTEGER AS month_number,
    monthname(calendar_date) AS month_name,
    strftime(calendar_date, '%b') AS month_short,
    strftime(calendar_date, '%Y-%m') AS year_month,
    strftime(calendar_date, '%Y%m')::INTEGER AS year_month_sort,
    week(calendar_date)::INTEGER AS iso_week,
    day(calendar_date)::INTEGER AS day_of_month,
    dayname(calendar_date) AS day_name,
    (day(calendar_date + 1) = 1)::INTEGER AS is_month_end,
    (SELECT count(*) FROM fact_claims WHERE loss_date = calendar_date) AS claims_by_loss,
    (SELECT count(*) FROM fact_claims WHERE report_date = calendar_date) AS claims_by_report,
    (SELECT count(*) FROM fact_claims WHERE settlement_date = calendar_date) AS claims_by_settlement
FROM (${calendar_days})
