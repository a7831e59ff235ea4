SELECT
    claim_id, raw_row_id, policy_id, loss_date, report_date,
    claim_amount, paid_amount, reserve_amount, total_incurred,
    (report_date - loss_date)::INTEGER AS reporting_delay_check
FROM (${typed_extract})
WHERE claim_amount > 0 AND total_incurred >= 0 AND report_date >= loss_date
QUALIFY raw_row_id = min(raw_row_id) OVER (PARTITION BY claim_id)
