WITH cut AS (
    SELECT
        claim_id,
        folded_claim_status,
        loss_date,
        if(report_date > DATE '2026-08-31', DATE '2026-08-31', report_date) AS report_date,
        if(assignment_date > DATE '2026-08-31', NULL, assignment_date) AS assignment_date,
        if(assessment_date > DATE '2026-08-31', NULL, assessment_date) AS assessment_date,
        if(decision_date > DATE '2026-08-31', NULL, decision_date) AS decision_date,
        settlement_date
    FROM (${latest_messages})
)
SELECT
    * EXCLUDE (folded_claim_status),
    (report_date - loss_date)::INTEGER AS reporting_delay_days,
    (assignment_date - report_date)::INTEGER AS assignment_days,
    (assessment_date - assignment_date)::INTEGER AS assessment_days,
    (decision_date - assessment_date)::INTEGER AS decision_days,
    if(folded_claim_status IN ('settled', 'closed'), settlement_date - report_date, NULL)::INTEGER
        AS settlement_days,
    if(
        folded_claim_status IN ('settled', 'closed', 'rejected'), 0, DATE '2026-08-31' - report_date
    )::INTEGER AS open_claim_age_days,
    coalesce(strftime(COLUMNS('^(loss|report|settlement)_date$'), '%Y%m%d')::INTEGER, 0)
        AS '\1_date_key',
    strftime(report_date, '%Y-%m') AS ingestion_batch
FROM cut
