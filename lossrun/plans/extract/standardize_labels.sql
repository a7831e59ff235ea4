SELECT
    raw_row_id,
    max(label) FILTER (column_name = 'region') AS region,
    max(label) FILTER (column_name = 'channel') AS channel,
    max(label) FILTER (column_name = 'claim_type') AS claim_type,
    max(label) FILTER (column_name = 'claim_status') AS claim_status,
    (4 - count(by_spelling))::INTEGER AS unmatched_labels
FROM (SELECT *, coalesce(by_spelling, if(spelling = '', NULL, cell)) AS label FROM (${label_cells}))
GROUP BY raw_row_id
