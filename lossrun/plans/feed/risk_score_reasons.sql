WITH terms AS (
    UNPIVOT (
        SELECT
            claim_id,
            0.115 * coalesce(reporting_delay_days, 0) AS delay,
            0.31 * least(prior_claims_count, 4) AS prior,
            if(folded_claim_type = 'theft', 0.72, 0) AS theft,
            if(folded_claim_type = 'fire', 0.35, 0) AS fire,
            if(claim_amount >= 250000, 0.43, 0) AS large_loss,
            if(folded_channel IN ('digital', 'direct'), 0.28, 0) AS channel,
            if(policy_tenure_months < 9, 0.37, 0) AS new_policy,
            if(folded_region IN ('aldermark', 'kirravale-tessock', 'kvt'), 0.22, 0) AS region,
            0 AS "none"
        FROM (${latest_messages})
        JOIN (${lifecycle_as_of}) USING (claim_id)
        JOIN (${prior_claims}) USING (claim_id)
    ) ON COLUMNS(* EXCLUDE (claim_id)) INTO NAME term VALUE part
), reasons AS (
    SELECT *, sum(part) OVER of_claim - 3.35 + 1.6 AS shifted
    FROM terms
    WINDOW of_claim AS (PARTITION BY claim_id)
    QUALIFY part <> 0 OR (term = 'none' AND bool_and(part = 0) OVER of_claim)
)
SELECT
    claim_id,
    term,
    part::DECIMAL(12, 3) AS contribution,
    row_number() OVER (PARTITION BY claim_id ORDER BY part DESC, term)::INTEGER AS reason_rank,
    round(least(99.8, greatest(1, 100 / (1 + exp(-shifted)))), 1)::DECIMAL(5, 2) AS rule_score,
    round(least(99.8, greatest(1, 100 / (1 + exp(part - shifted)))), 1)::DECIMAL(5, 2)
        AS score_without_term
FROM reasons
