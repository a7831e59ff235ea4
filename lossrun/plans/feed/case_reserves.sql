SELECT
    claim_id,
    if(
        folded_claim_status IN ('settled', 'closed', 'rejected'),
        0,
        round(greatest(approved * if(complexity_points >= 3, 1.08, 1.02) - paid, 0.12 * claim), 2)
    )::DECIMAL(18, 2) AS reserve_amount,
    (paid + reserve_amount)::DECIMAL(18, 2) AS total_incurred
FROM (
    SELECT claim_id, folded_claim_status, coalesce(COLUMNS('^(.*)_amount$'), 0)::DECIMAL(28, 2)
        AS '\1'
    FROM (${latest_messages})
)
JOIN (${severity_and_complexity}) USING (claim_id)
