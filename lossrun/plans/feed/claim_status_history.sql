WITH states AS (
    SELECT claim_id, changed_at, message_id, coalesce(
        label, if(trim(claim_status, ${white_space}) = '', NULL, claim_status)
    ) AS status
    FROM claim_feed LEFT JOIN (${label_spellings})
        ON column_name = 'claim_status' AND spelling = lower(trim(claim_status, ${white_space}))
    QUALIFY row_number() OVER (PARTITION BY claim_id, changed_at ORDER BY message_id DESC) = 1
), changes AS (
    FROM states
    WINDOW in_order AS (PARTITION BY claim_id ORDER BY changed_at)
    QUALIFY row_number() OVER in_order = 1 OR status IS DISTINCT FROM lag(status) OVER in_order
)
SELECT
    claim_id,
    (row_number() OVER in_order)::INTEGER AS spell_number,
    status AS claim_status,
    stage_group,
    message_id AS first_message_id,
    changed_at::DATE AS from_date,
    (lead(changed_at) OVER in_order)::DATE AS to_date,
    date_diff('microsecond', changed_at, lead(changed_at) OVER in_order) // 1000000
        AS duration_seconds,
    to_date IS NULL AS is_current
FROM changes LEFT JOIN dim_status ON status = dim_status.claim_status
WINDOW in_order AS (PARTITION BY claim_id ORDER BY changed_at)
