-- The members of the dimensions that extracts and feeds name by label.
SELECT 'region' AS column_name, region_key AS key, region AS label FROM dim_region
UNION ALL SELECT 'channel', channel_key, channel FROM dim_channel
UNION ALL SELECT 'claim_type', claim_type_key, claim_type FROM dim_claim_type
UNION ALL SELECT 'claim_status', status_key, claim_status FROM dim_status
UNION ALL SELECT 'product', product_key, product FROM dim_product
