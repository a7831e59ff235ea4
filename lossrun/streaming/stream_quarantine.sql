SELECT
    if(blank_ingestion_batch, '(Blank)', ingestion_batch) AS ingestion_batch,
    count(*) AS raw_rows,
    count(*) FILTER (validation_outcome = 'ACCEPT') AS accepted_rows,
    count(*) FILTER (validation_outcome = 'QUARANTINE') AS quarantined_rows,
    count(*) FILTER (amount_rule = 'FAIL') AS amount_failures,
    count(*) FILTER (date_rule = 'FAIL') AS date_failures,
    count(*) FILTER (region_rule = 'FAIL') AS region_failures
FROM (${quarantine_split}) JOIN (${typed_extract}) USING (raw_row_id)
GROUP BY 1
