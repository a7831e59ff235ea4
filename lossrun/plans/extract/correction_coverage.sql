SELECT
    issue_type,
    count(found) AS detected,
    count(listed) AS logged,
    count(*) FILTER (found AND listed) AS matched,
    detected - matched AS unlogged,
    logged - matched AS undetected,
    matched / nullif(detected, 0) AS coverage
FROM (SELECT raw_row_id, column_name, issue_type, true AS found FROM (${detect_issues}))
FULL JOIN (SELECT DISTINCT raw_row_id, column_name, issue_type, true AS listed
    FROM claim_corrections)
    USING (raw_row_id, column_name, issue_type)
GROUP BY issue_type
