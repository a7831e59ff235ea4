-- For each row of `suspects` (raw_row_id, column_name, issue_type), whether the rule holds.
WITH located AS (
    SELECT
        suspects.*, cell, loss_date, copies, trim(cell, ${white_space}) AS bare,
        TRY_CAST(regexp_extract(bare, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(18, 2)) AS amount,
        try_strptime(
            regexp_extract(regexp_replace(bare, '^0000', ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'),
            '%Y-%m-%d'
        )::DATE AS day
    FROM suspects
    LEFT JOIN (${extract_cells}) USING (raw_row_id, column_name)
    LEFT JOIN (
        SELECT raw_row_id, loss_date, count(*) OVER (PARTITION BY claim_id) AS copies
        FROM (${typed_extract})
    ) USING (raw_row_id)
)
SELECT * EXCLUDE (loss_date, copies, bare, amount, day), coalesce(cell IS NOT NULL AND CASE
    WHEN issue_type IN ('Missing Region', 'Missing Claim Amount', 'Blank Channel') THEN bare = ''
    WHEN issue_type = 'Negative Claim Amount' THEN amount < 0
    WHEN issue_type = 'Inconsistent Region Naming'
        THEN bare <> '' AND cell NOT IN (SELECT region FROM dim_region)
    WHEN issue_type = 'Inconsistent Claim Status'
        THEN bare <> '' AND cell NOT IN (SELECT claim_status FROM dim_status)
    WHEN issue_type = 'Incorrect Date Ordering' THEN day < loss_date
    WHEN issue_type = 'Future Settlement Date' THEN day > DATE '2026-08-31'
    WHEN issue_type = 'Whitespace' THEN bare <> cell
    WHEN issue_type = 'Invalid Claim Type' THEN cell NOT IN (SELECT claim_type FROM dim_claim_type)
    WHEN issue_type = 'Mixed Capitalization'
        THEN cell NOT IN (SELECT claim_type FROM dim_claim_type)
        AND lower(cell) IN (SELECT lower(claim_type) FROM dim_claim_type)
    WHEN issue_type = 'Duplicate Row' THEN copies > 1
END, false) AS confirmed
FROM located
