-- Every day of the reporting calendar.
SELECT day::DATE AS calendar_date
FROM generate_series(DATE '2024-01-01', DATE '2026-08-31', INTERVAL 1 DAY) AS days (day)
