SELECT
    claim_id,
    if(blank_policy_id, NULL, policy_id) AS policy_id,
    COLUMNS('_(date|key|amount|incurred|score|flag|days|count|months)$'),
    if(blank_claim_complexity, NULL, claim_complexity) AS claim_complexity,
    if(blank_ingestion_batch, NULL, ingestion_batch) AS ingestion_batch,
    if(trim(review_priority, ${white_space}) = '', NULL, review_priority) AS review_priority,
    coalesce(strftime(COLUMNS('^(loss|report|settlement)_date$'), '%Y%m%d')::INTEGER, 0)
        AS '\1_date_key',
    (assignment_date - report_date)::INTEGER AS assignment_days,
    (assessment_date - assignment_date)::INTEGER AS assessment_days,
    (decision_date - assessment_date)::INTEGER AS decision_days,
    claim_status AS lifecycle_stage
FROM (${screened_claims})
WHERE is_first AND passes
