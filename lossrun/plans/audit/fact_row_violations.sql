-- The rows of `candidates` that break each constraint of the fact.
WITH typed AS (
    SELECT *, count(*) OVER (PARTITION BY claim_id) AS copies FROM candidates
), nulls AS (
    SELECT
        count(*) - count(COLUMNS('^(loss|report)_date$|_(key|amount|incurred|score|flag|days|count|months)$')),
        count(*) FILTER (blank_policy_id) AS policy_id,
        count(*) FILTER (blank_claim_complexity) AS claim_complexity,
        count(*) FILTER (blank_ingestion_batch) AS ingestion_batch
    FROM (SELECT * EXCLUDE (settlement_days, documentation_missing_flag) FROM typed)
), checks AS (
    SELECT
        count(*) FILTER (claim_amount <= 0) AS claim_amount,
        count(*) FILTER (fraud_risk_score NOT BETWEEN 0 AND 100) AS fraud_risk_score,
        count(*) FILTER (fraud_referral_flag NOT IN (0, 1)) AS fraud_referral_flag,
        count(*) FILTER (synthetic_fraud_target_flag NOT IN (0, 1)) AS synthetic_fraud_target_flag,
        count(*) FILTER (reopened_flag NOT IN (0, 1)) AS reopened_flag,
        count(*) FILTER (complaint_flag NOT IN (0, 1)) AS complaint_flag,
        count(*) FILTER (sla_met_flag NOT IN (0, 1)) AS sla_met_flag,
        count(*) FILTER (report_date < loss_date) AS report_date,
        count(*) FILTER (settlement_date < report_date) AS settlement_date,
        count(*) FILTER (total_incurred <> paid_amount::DECIMAL(28, 2) + reserve_amount)
            AS total_incurred
    FROM typed
)
SELECT
    'primary_key' AS constraint_type, 'claim_id' AS column_name,
    count(*) FILTER (blank_claim_id OR copies > 1) AS violations
FROM typed
UNION ALL SELECT 'not_null', * FROM (UNPIVOT nulls ON COLUMNS(*))
UNION ALL SELECT 'check', * FROM (UNPIVOT checks ON COLUMNS(*))
