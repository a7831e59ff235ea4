SELECT
    claim_id, handler, claim_status, open_claim_age_days, reserve_amount,
    rank() OVER (PARTITION BY handler_key ORDER BY reserve_amount DESC)::INTEGER AS reserve_rank,
    reserve_amount / nullif(sum(reserve_amount) OVER (PARTITION BY handler_key), 0)
        AS share_of_aged_reserve
FROM (${labelled_claims})
WHERE is_open AND open_claim_age_days >= 30 AND reserve_amount IS NOT NULL AND handler IS NOT NULL
QUALIFY reserve_rank <= 10
