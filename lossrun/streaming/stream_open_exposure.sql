SELECT
    coalesce(handler, '(Blank)') AS handler,
    count(*) AS open_claims,
    count(*) FILTER (claim_amount >= 250000) AS large_losses,
    (coalesce(sum(claim_amount), 0) - coalesce(sum(paid_amount), 0))::DECIMAL(28, 2)
        AS unpaid_amount
FROM (${latest_messages}) LEFT JOIN dim_handler USING (handler_key)
WHERE coalesce(folded_claim_status, '') NOT IN ('settled', 'closed', 'rejected')
GROUP BY 1
