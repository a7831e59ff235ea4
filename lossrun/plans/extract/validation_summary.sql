WITH entries AS (${extract_validation}), overall AS (
    SELECT
        (SELECT count(*) FROM claims_raw) AS raw_rows,
        (SELECT count(DISTINCT coalesce(claim_id, '')) FROM claims_raw) AS unique_claim_ids,
        count(*) AS logged_issue_events,
        count(*) FILTER (confirmed) AS detected_issue_events,
        count(*) FILTER (NOT confirmed) AS missed_issue_events,
        count(*) FILTER (confirmed AND issue_type = 'Duplicate Row') AS duplicate_issue_events
    FROM entries
), with_rates AS (
    SELECT
        *,
        raw_rows - unique_claim_ids AS duplicate_raw_rows,
        coalesce(
            (2000000 * detected_issue_events + logged_issue_events)
                // nullif(2 * logged_issue_events, 0) / 1e6,
            1
        ) AS detection_rate
    FROM overall
)
SELECT metric, 'All' AS label, metric_value::DOUBLE AS metric_value
FROM (UNPIVOT with_rates ON COLUMNS(*) INTO NAME metric VALUE metric_value)
UNION ALL SELECT 'issues_by_type', issue_type, count(*) FROM entries WHERE confirmed GROUP BY ALL
UNION ALL SELECT 'issues_by_severity', severity, count(*) FROM entries WHERE confirmed GROUP BY ALL
