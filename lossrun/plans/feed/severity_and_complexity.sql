SELECT
    claim_id,
    CASE
        WHEN claim_amount <= 25000 THEN 'Low'
        WHEN claim_amount <= 100000 THEN 'Moderate'
        WHEN claim_amount <= 250000 THEN 'High'
        WHEN claim_amount > 250000 THEN 'Large Loss'
    END AS severity_band,
    if(claim_amount >= 100000, 1, 0) + if(claim_amount >= 250000, 1, 0)
        + if(folded_claim_type IN ('fire', 'liability', 'flood', 'weather'), 1, 0)
        + if(folded_product = 'agricultural', 1, 0) AS complexity_points,
    ['Standard', 'Standard', 'Moderate', 'Complex', 'Specialist'][complexity_points + 1]
        AS claim_complexity
FROM (${latest_messages})
