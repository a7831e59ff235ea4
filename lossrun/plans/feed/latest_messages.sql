-- Each claim's latest message, with its labels also stripped and in lower case.
SELECT
    *,
    lower(trim(COLUMNS('^(product|region|claim_type|channel|claim_status)$'), ${white_space}))
        AS 'folded_\1'
FROM claim_feed
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, message_id DESC) = 1
