-- The losses of the calendar moved back a year, under the page row that they are compared with.
SELECT * REPLACE (
    if(breakdown = 'month', strftime(loss_date + INTERVAL 1 YEAR, '%Y-%m'), category) AS category
)
FROM (${claims_by_breakdown})
WHERE loss_date BETWEEN DATE '2024-01-01' AND DATE '2025-08-31'
