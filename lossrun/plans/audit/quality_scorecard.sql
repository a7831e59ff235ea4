WITH both_tables AS (
    SELECT 'fact_claims' AS table_name, * FROM fact_claims
    UNION ALL BY NAME
    SELECT 'claims_raw' AS table_name, * FROM (${typed_extract})
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, id) AS copies
    FROM (SELECT *, if(trim(claim_id, ${white_space}) = '', NULL, claim_id) AS id FROM both_tables)
), failures AS (
    SELECT table_name, id, unnest([
        if(id IS NULL, 'MISSING_CLAIM_ID', NULL),
        if(claim_amount > 0, NULL, 'INVALID_AMOUNT'),
        if(report_date < loss_date, 'INVALID_REPORT_ORDER', NULL),
        if(settlement_date < report_date, 'INVALID_SETTLEMENT_ORDER', NULL),
        if(
            abs(total_incurred::DECIMAL(28, 2) - paid_amount - reserve_amount) > 0.01,
            'INCURRED_MISMATCH', NULL
        ),
        if(copies > 1, 'DUPLICATE_CLAIM', NULL)
    ]) AS issue_type
    FROM counted
)
SELECT table_name, issue_type, count(*) AS issue_count, count(DISTINCT id) AS affected_claims
FROM failures
WHERE issue_type IS NOT NULL
GROUP BY ALL
