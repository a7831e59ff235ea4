SELECT
    supplier_key,
    dim_supplier.supplier,
    dim_supplier.supplier_type,
    count(claim_id) AS claims,
    count(*) FILTER (claim_status = 'Awaiting Supplier') AS awaiting_supplier,
    count(*) FILTER (region_key <> dim_supplier.home_region_key) AS away_claims,
    avg(settlement_days) AS average_settlement_days,
    sum(claim_amount) / nullif(sum(expected) FILTER (claim_amount IS NOT NULL), 0) AS cost_index
FROM dim_supplier
LEFT JOIN (
    SELECT *, avg(claim_amount) OVER (PARTITION BY product_key, claim_type_key) AS expected
    FROM (${labelled_claims})
) USING (supplier_key)
GROUP BY ALL
