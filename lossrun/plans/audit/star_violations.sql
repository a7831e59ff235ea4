WITH candidates AS (
    SELECT *, coalesce(
        trim(COLUMNS('^(claim_id|policy_id|claim_complexity|ingestion_batch)$'), ${white_space}), ''
    ) = '' AS 'blank_\1'
    FROM fact_claims
), members AS (
    SELECT 'dim_product' AS table_name, 'product_key' AS key_name, 'product' AS label_name,
        product_key AS key, product AS label FROM dim_product
    UNION ALL SELECT 'dim_region', 'region_key', 'region', region_key, region FROM dim_region
    UNION ALL SELECT 'dim_claim_type', 'claim_type_key', 'claim_type', claim_type_key, claim_type
        FROM dim_claim_type
    UNION ALL SELECT 'dim_handler', 'handler_key', 'handler', handler_key, handler FROM dim_handler
    UNION ALL SELECT 'dim_channel', 'channel_key', 'channel', channel_key, channel FROM dim_channel
    UNION ALL SELECT 'dim_supplier', 'supplier_key', 'supplier', supplier_key, supplier
        FROM dim_supplier
    UNION ALL SELECT 'dim_status', 'status_key', 'claim_status', status_key, claim_status
        FROM dim_status
), counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY table_name, key) AS same_key,
        count(label) OVER (PARTITION BY table_name, label) AS same_label
    FROM members
)
SELECT table_name, 'primary_key' AS constraint_type, key_name AS column_name,
    count(*) FILTER (key IS NULL OR same_key > 1) AS violations FROM counted GROUP BY ALL
UNION ALL SELECT table_name, 'unique', label_name, count(*) FILTER (same_label > 1)
    FROM counted GROUP BY ALL
UNION ALL SELECT table_name, 'not_null', label_name, count(*) - count(label)
    FROM counted GROUP BY ALL
UNION ALL SELECT 'dim_product', 'not_null', 'portfolio', count(*) - count(portfolio)
    FROM dim_product
UNION ALL SELECT 'dim_claim_type', 'not_null', 'cause_group', count(*) - count(cause_group)
    FROM dim_claim_type
UNION ALL SELECT 'dim_handler', 'not_null', 'team', count(*) - count(team) FROM dim_handler
UNION ALL SELECT 'dim_channel', 'not_null', 'channel_group', count(*) - count(channel_group)
    FROM dim_channel
UNION ALL SELECT 'dim_status', 'not_null', * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS('_(group|order|flag)$')) FROM dim_status) ON COLUMNS(*)
)
UNION ALL SELECT 'dim_handler', 'check', 'monthly_capacity', count(*) FILTER (monthly_capacity <= 0)
    FROM dim_handler
UNION ALL SELECT 'dim_status', 'check', 'open_status_flag',
    count(*) FILTER (open_status_flag NOT IN (0, 1)) FROM dim_status
UNION ALL SELECT 'dim_supplier', 'foreign_key', 'home_region_key', count(home_region_key)
    FROM dim_supplier ANTI JOIN dim_region ON home_region_key = region_key
UNION ALL SELECT 'fact_claims', * FROM (${fact_row_violations})
UNION ALL SELECT 'fact_claims', 'foreign_key', * FROM (
    UNPIVOT (
        SELECT
            count(product_key) - count(product) AS product_key,
            count(region_key) - count(region) AS region_key,
            count(claim_type_key) - count(claim_type) AS claim_type_key,
            count(handler_key) - count(handler) AS handler_key,
            count(channel_key) - count(channel) AS channel_key,
            count(supplier_key) - count(supplier) AS supplier_key,
            count(status_key) - count(claim_status) AS status_key,
            count(severity_key) - count(severity_band) AS severity_key,
            count(risk_key) - count(risk_band) AS risk_key
        FROM (${labelled_claims})
    ) ON COLUMNS(*)
)
