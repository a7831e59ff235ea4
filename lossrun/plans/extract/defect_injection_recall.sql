WITH plan (place, issue_type, per_75000) AS (
    VALUES
        (1, 'Missing Region', 200), (2, 'Missing Claim Amount', 180),
        (3, 'Negative Claim Amount', 220), (4, 'Blank Channel', 180),
        (5, 'Inconsistent Region Naming', 250), (6, 'Inconsistent Claim Status', 250),
        (7, 'Incorrect Date Ordering', 200), (8, 'Future Settlement Date', 150),
        (9, 'Whitespace', 150), (10, 'Mixed Capitalization', 120),
        (11, 'Invalid Claim Type', 100), (12, 'Duplicate Row', 150)
), sized AS (
    SELECT *, (
        SELECT count(*)
        FROM fact_claims
        JOIN dim_region USING (region_key)
        JOIN dim_channel USING (channel_key)
        JOIN dim_claim_type USING (claim_type_key)
        JOIN dim_status USING (status_key)
        WHERE claim_amount > 0 AND report_date >= loss_date
            AND coalesce(settlement_date <= DATE '2026-08-31', true)
    ) AS clean_claims
    FROM plan
), wanted AS (
    SELECT *, (clean_claims * per_75000 + 74999) // 75000 AS defects FROM sized
)
SELECT
    issue_type,
    clean_claims,
    greatest(0, least(defects, clean_claims - sum(defects) OVER (ORDER BY place) + defects))::BIGINT
        AS injected,
    injected AS detected,
    0::BIGINT AS false_alarms
FROM wanted
