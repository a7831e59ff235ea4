-- The release checks without their freely worded evidence.
WITH checks (check_name, observed, lowest, highest) AS (
    SELECT 'unique_grain', (count(*) - count(DISTINCT claim_id))::DOUBLE, 0.0, 0.0 FROM fact_claims
    UNION ALL SELECT 'positive_amounts', count(*) FILTER (coalesce(claim_amount, 0) <= 0), 0, 0
        FROM fact_claims
    UNION ALL SELECT 'lifecycle_dates',
        count(*) FILTER (report_date < loss_date OR settlement_date > DATE '2026-08-31'), 0, 0
        FROM fact_claims
    UNION ALL SELECT 'dimension_keys', count(*), 0, 0 FROM (${orphan_keys})
    UNION ALL SELECT 'issue_rate', (SELECT count(*) FROM quality_issues) / nullif(count(*), 0),
        0.02, 0.04 FROM fact_claims
    UNION ALL SELECT 'financial_reconciliation', max(largest_difference), 0, 0.011
        FROM (${financial_reconciliation})
)
SELECT check_name, observed, if(observed BETWEEN lowest AND highest, 'PASS', 'FAIL') AS status
FROM checks
