WITH RECURSIVE months AS (
    SELECT
        handlers.handler_key, month, monthly_capacity, count(claim_id) AS assigned_claims,
        if(monthly_capacity > 0, monthly_capacity, NULL) AS usable
    FROM (
        SELECT *, unnest(range(DATE '2024-01-01', DATE '2026-09-01', INTERVAL 1 MONTH))::DATE
            AS month
        FROM dim_handler
    ) AS handlers
    LEFT JOIN fact_claims ON fact_claims.handler_key = handlers.handler_key
        AND date_trunc('month', assignment_date) = month
    GROUP BY handlers.handler_key, month, monthly_capacity
), carried AS (
    SELECT handler_key, DATE '2023-12-01' AS month, 0::BIGINT AS left_over FROM dim_handler
    UNION ALL
    SELECT months.handler_key, months.month, greatest(0, left_over + assigned_claims - usable)
    FROM carried
    JOIN months ON months.handler_key = carried.handler_key
        AND months.month = carried.month + INTERVAL 1 MONTH
)
SELECT
    handler_key, strftime(month, '%Y-%m') AS year_month, assigned_claims, monthly_capacity,
    assigned_claims / usable AS utilization,
    if(usable IS NULL, NULL, left_over) AS carried_claims
FROM months JOIN carried USING (handler_key, month)
