WITH pairs AS (
    SELECT unnest([
        {table_name: 'dim_product', member_key: typed.product_key, text: raw.product},
        {table_name: 'dim_region', member_key: typed.region_key, text: raw.region},
        {table_name: 'dim_claim_type', member_key: typed.claim_type_key, text: raw.claim_type},
        {table_name: 'dim_handler', member_key: typed.handler_key, text: raw.handler},
        {table_name: 'dim_channel', member_key: typed.channel_key, text: raw.channel},
        {table_name: 'dim_supplier', member_key: typed.supplier_key, text: raw.supplier},
        {table_name: 'dim_status', member_key: typed.status_key, text: raw.claim_status}
    ], recursive := true)
    FROM claims_raw AS raw JOIN (${typed_extract}) AS typed USING (raw_row_id)
), spellings AS (
    SELECT table_name, member_key, nullif(trim(text, ${white_space}), '') AS label, count(*) AS uses
    FROM pairs
    WHERE member_key IS NOT NULL
    GROUP BY ALL
), observed AS (
    SELECT
        table_name, member_key, sum(uses) AS all_uses,
        first(label ORDER BY label IS NULL, uses DESC, label) AS observed_label
    FROM spellings
    GROUP BY ALL
), governed (table_name, member_key, governed_label) AS (
    SELECT 'dim_product', product_key, product FROM dim_product
    UNION ALL SELECT 'dim_region', region_key, region FROM dim_region
    UNION ALL SELECT 'dim_claim_type', claim_type_key, claim_type FROM dim_claim_type
    UNION ALL SELECT 'dim_handler', handler_key, handler FROM dim_handler
    UNION ALL SELECT 'dim_channel', channel_key, channel FROM dim_channel
    UNION ALL SELECT 'dim_supplier', supplier_key, supplier FROM dim_supplier
    UNION ALL SELECT 'dim_status', status_key, claim_status FROM dim_status
)
SELECT
    table_name, member_key, governed_label, observed_label,
    coalesce(all_uses, 0)::BIGINT AS extract_rows,
    CASE
        WHEN governed_label IS NULL THEN 'new'
        WHEN all_uses IS NULL THEN 'unused'
        WHEN observed_label <> governed_label THEN 'relabelled'
        ELSE 'known'
    END AS member_state
FROM observed FULL JOIN governed USING (table_name, member_key)
