SELECT
    (4 - bit_count(grouping(operating_zone, region, product, claim_type)))::INTEGER AS depth,
    coalesce(operating_zone, 'All') AS operating_zone,
    coalesce(region, 'All') AS region,
    coalesce(product, 'All') AS product,
    coalesce(claim_type, 'All') AS claim_type,
    count(*) AS claims,
    count(*) FILTER (is_open) AS open_claims,
    count(*) FILTER (claim_status = 'Settled') AS settled_claims,
    count(*) FILTER (claim_status = 'Rejected') AS rejected_claims,
    count(DISTINCT policy_id) AS policies,
    count(DISTINCT handler_key) AS active_handlers,
    claims / nullif(policies, 0) AS claims_per_policy,
    claims / nullif(active_handlers, 0) AS claims_per_handler,
    sum(claim_amount)::DECIMAL(28, 2) AS total_claim_amount,
    sum(approved_amount)::DECIMAL(28, 2) AS total_approved
FROM (${captioned_claims})
GROUP BY ROLLUP (operating_zone, region, product, claim_type)
HAVING count(*) > 0
