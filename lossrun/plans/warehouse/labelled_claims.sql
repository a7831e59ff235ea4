-- The fact with the attributes of all its dimensions; null for an unknown key.
SELECT
    *,
    CASE severity_key
        WHEN 1 THEN 'Low' WHEN 2 THEN 'Moderate' WHEN 3 THEN 'High' WHEN 4 THEN 'Large Loss'
    END AS severity_band,
    CASE risk_key
        WHEN 1 THEN 'Low' WHEN 2 THEN 'Moderate' WHEN 3 THEN 'High' WHEN 4 THEN 'Critical'
    END AS risk_band,
    strftime(loss_date, '%Y-%m') AS loss_month,
    coalesce(open_status_flag = 1, false) AS is_open
FROM fact_claims
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_region USING (region_key)
LEFT JOIN dim_claim_type USING (claim_type_key)
LEFT JOIN dim_handler USING (handler_key)
LEFT JOIN dim_channel USING (channel_key)
LEFT JOIN dim_supplier USING (supplier_key)
LEFT JOIN dim_status USING (status_key)
