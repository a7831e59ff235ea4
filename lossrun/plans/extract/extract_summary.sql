SELECT
    DATE '2026-08-31' AS as_of_date, raw_rows, claims, issue_events, affected_rows,
    (2000000 * issue_events + claims) // nullif(2 * claims, 0) / 1e6 AS issue_rate,
    claims > 0 AND 100 * issue_events BETWEEN 2 * claims AND 4 * claims AS rate_in_range,
    date_min, date_max
FROM (
    SELECT
        count(*) AS raw_rows,
        count(DISTINCT claim_id) FILTER (NOT blank_claim_id) AS claims,
        (SELECT count(*) FROM claim_corrections) AS issue_events,
        (SELECT count(DISTINCT raw_row_id) FROM claim_corrections) AS affected_rows,
        min(loss_date) AS date_min,
        max(loss_date) AS date_max
    FROM (${typed_extract})
)
