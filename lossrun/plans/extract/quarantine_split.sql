SELECT
    raw_row_id,
    if(claim_amount > 0, 'PASS', 'FAIL') AS amount_rule,
    if(report_date >= loss_date, 'PASS', 'FAIL') AS date_rule,
    if(known.region IS NOT NULL, 'PASS', 'FAIL') AS region_rule,
    if('FAIL' IN (amount_rule, date_rule, region_rule), 'QUARANTINE', 'ACCEPT')
        AS validation_outcome
FROM (${typed_extract})
JOIN (${raw_staging}) AS staged USING (raw_row_id)
LEFT JOIN (SELECT DISTINCT region FROM dim_region) AS known ON known.region = staged.region
