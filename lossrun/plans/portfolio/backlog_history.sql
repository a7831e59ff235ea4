SELECT
    month_ends.region,
    month_end,
    count(claim_id) AS open_claims,
    count(*) FILTER (month_end - report_date >= 30) AS open_30_plus,
    count(*) FILTER (month_end - report_date >= 60) AS open_60_plus,
    avg(month_end - report_date) AS average_open_age
FROM (
    SELECT DISTINCT region, last_day(calendar_date) AS month_end
    FROM (${region_days})
) AS month_ends
LEFT JOIN (
    SELECT
        region, claim_id, report_date,
        if(is_open, DATE 'infinity', coalesce(settlement_date, decision_date, report_date)) AS ended
    FROM (${claims_by_region_and_total})
    WHERE open_status_flag IS NOT NULL
) AS claims ON claims.region = month_ends.region AND report_date <= month_end AND ended > month_end
GROUP BY ALL
