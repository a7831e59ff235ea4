WITH valid AS (
    SELECT *
    FROM (${typed_extract})
    WHERE NOT blank_claim_id AND claim_amount > 0 AND report_date >= loss_date
        AND coalesce(settlement_date <= DATE '2026-08-31', true)
    QUALIFY raw_row_id = min(raw_row_id) OVER (PARTITION BY claim_id)
)
SELECT
    claim_id,
    if(claim_id IN (SELECT claim_id FROM fact_claims), 'updated', 'inserted') AS merge_action,
    loss_date, settlement_date, status_key, handler_key, claim_amount, total_incurred
FROM valid
UNION ALL
SELECT
    claim_id, 'kept', loss_date, settlement_date, status_key, handler_key, claim_amount,
        total_incurred
FROM fact_claims ANTI JOIN valid USING (claim_id)
