WITH keys AS (
    SELECT claim_id, total_incurred, unnest([
        {key_column: 'product_key', key: product_key, label: product},
        {key_column: 'region_key', key: region_key, label: region},
        {key_column: 'claim_type_key', key: claim_type_key, label: claim_type},
        {key_column: 'handler_key', key: handler_key, label: handler},
        {key_column: 'channel_key', key: channel_key, label: channel},
        {key_column: 'supplier_key', key: supplier_key, label: supplier},
        {key_column: 'status_key', key: status_key, label: claim_status},
        {key_column: 'severity_key', key: severity_key, label: severity_band},
        {key_column: 'risk_key', key: risk_key, label: risk_band}
    ], recursive := true)
    FROM (${labelled_claims})
)
SELECT
    key_column, coalesce(key::VARCHAR, '(Blank)') AS key_value, count(*) AS claims,
    sum(total_incurred)::DECIMAL(28, 2) AS total_incurred, min(claim_id) AS first_claim_id
FROM keys
WHERE label IS NULL
GROUP BY ALL
