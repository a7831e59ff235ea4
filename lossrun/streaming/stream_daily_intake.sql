SELECT
    changed_at::DATE AS change_date,
    count(*) AS messages,
    count(DISTINCT claim_id) AS claims,
    count(*) FILTER (delay > 86400) AS late_messages,
    max(delay) AS longest_delay_seconds
FROM (
    SELECT DISTINCT
        message_id, claim_id, changed_at,
        floor((epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS delay
    FROM claim_feed
)
GROUP BY change_date
