SELECT
    'fact_claims' AS table_name, strftime(loss_date, '%Y-%m') AS loss_month,
    count(*) AS row_count, sum(total_incurred)::DECIMAL(28, 2) AS total_incurred
FROM fact_claims
GROUP BY loss_month
UNION ALL SELECT 'dim_product', 'All', count(*), NULL FROM dim_product
UNION ALL SELECT 'dim_region', 'All', count(*), NULL FROM dim_region
UNION ALL SELECT 'dim_claim_type', 'All', count(*), NULL FROM dim_claim_type
UNION ALL SELECT 'dim_handler', 'All', count(*), NULL FROM dim_handler
UNION ALL SELECT 'dim_channel', 'All', count(*), NULL FROM dim_channel
UNION ALL SELECT 'dim_supplier', 'All', count(*), NULL FROM dim_supplier
UNION ALL SELECT 'dim_status', 'All', count(*), NULL FROM dim_status
UNION ALL SELECT 'dim_date', 'All', DATE '2026-08-31' - DATE '2024-01-01' + 1, NULL
UNION ALL SELECT 'dim_severity', 'All', 4, NULL
UNION ALL SELECT 'dim_risk', 'All', 4, NULL
