-- Every day of the calendar for every region, and for the whole portfolio.
SELECT region, unnest((SELECT list(calendar_date) FROM (${calendar_days}))) AS calendar_date
FROM (SELECT region FROM dim_region UNION ALL SELECT 'All')
