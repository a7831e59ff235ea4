SELECT
    raw_row_id,
    claim_id,
    regexp_replace(
        nullif(trim(COLUMNS('^(region|channel|claim_type|claim_status)$'), ${white_space}), ''),
        '[\x{00}-\x{1F}\x{7F}-\x{9F}]', '', 'g'
    ),
    count(*) OVER (PARTITION BY claim_id) AS duplicate_row_count,
    (duplicate_row_count > 1)::INTEGER AS duplicate_flag
FROM (${extract_text})
