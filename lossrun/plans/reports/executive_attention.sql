WITH changes AS (
    SELECT
        region,
        period_label::INTEGER AS loss_year,
        (100 * severity_yoy)::DECIMAL(38, 9) AS growth,
        sla_variance_pp::DECIMAL(38, 9) AS points
    FROM (${year_over_year})
    WHERE length(period_label) = 4
), backlog AS (
    SELECT
        region,
        year(loss_date) AS loss_year,
        count(*) FILTER (open_claim_age_days >= 30) AS aged,
        ((2000 * aged + count(*)) // (2 * count(*))) * 0.1 AS aged_percent
    FROM (${claims_by_region_and_total})
    WHERE is_open AND loss_date <= DATE '2026-08-31'
    GROUP BY region, loss_year
)
SELECT
    loss_year,
    region,
    coalesce(
        if(growth >= 0, '▲', '▼') || ' Severity ' || round(abs(growth), 1) || '% YoY',
        'Severity comparison unavailable'
    ) AS severity_message,
    coalesce(
        if(points >= 0, '▲ SLA compliance +', '▼ SLA compliance -') || round(abs(points), 1)
            || ' pp',
        'SLA comparison unavailable'
    ) AS sla_message,
    format('▲ 30+ day backlog: {:,} claims ({})', coalesce(aged, 0), coalesce(aged_percent
        || '%', ''))
        AS backlog_message
FROM changes LEFT JOIN backlog USING (region, loss_year)
