WITH rules (precedence, column_name, issue_type, severity) AS (
    VALUES
        (1, 'region', 'Missing Region', 'High'),
        (2, 'region', 'Inconsistent Region Naming', 'Medium'),
        (1, 'claim_amount', 'Missing Claim Amount', 'Critical'),
        (2, 'claim_amount', 'Negative Claim Amount', 'Critical'),
        (1, 'channel', 'Blank Channel', 'Medium'),
        (2, 'channel', 'Whitespace', 'Low'),
        (1, 'claim_status', 'Inconsistent Claim Status', 'Medium'),
        (1, 'report_date', 'Incorrect Date Ordering', 'Critical'),
        (1, 'settlement_date', 'Future Settlement Date', 'Critical'),
        (1, 'claim_type', 'Mixed Capitalization', 'Low'),
        (2, 'claim_type', 'Invalid Claim Type', 'High')
), suspects AS (
    SELECT raw_row_id, rules.* FROM (${extract_cells}) JOIN rules USING (column_name)
), found AS (
    SELECT raw_row_id, column_name, issue_type, severity, cell
    FROM (${cell_defects})
    WHERE confirmed
    QUALIFY precedence = min(precedence) OVER (PARTITION BY raw_row_id, column_name)
    UNION ALL
    SELECT raw_row_id, 'claim_id', 'Duplicate Row', 'High', claim_id
    FROM (${extract_text})
    QUALIFY raw_row_id > min(raw_row_id) OVER (PARTITION BY claim_id)
)
SELECT * EXCLUDE (cell), if(cell = '', '<blank>', cell) AS original_value FROM found
