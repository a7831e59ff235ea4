SELECT
    claim_id, message_id, policy_id, loss_date, settlement_date, region, claim_status, handler_key,
    claim_amount, approved_amount, paid_amount
FROM (${latest_messages})
