WITH spellings AS (${label_spellings})
SELECT
    claim_id,
    (SELECT key FROM spellings WHERE column_name = 'product' AND spelling = folded_product)
        AS product_key,
    (SELECT key FROM spellings WHERE column_name = 'region' AND spelling = folded_region)
        AS region_key,
    (SELECT key FROM spellings WHERE column_name = 'claim_type' AND spelling = folded_claim_type)
        AS claim_type_key,
    (SELECT key FROM spellings WHERE column_name = 'channel' AND spelling = folded_channel)
        AS channel_key,
    (SELECT key FROM spellings WHERE column_name = 'claim_status'
        AND spelling = folded_claim_status)
        AS status_key,
    list_position(['Low', 'Moderate', 'High', 'Large Loss'], severity_band) AS severity_key,
    list_position(['Low', 'Moderate', 'High', 'Critical'], risk_band) AS risk_key
FROM (${latest_messages})
JOIN (${severity_and_complexity}) USING (claim_id)
JOIN (${risk_triage}) USING (claim_id)
