WITH choices (slicer, label, place) AS (
    SELECT 'product', product, 0 FROM dim_product
    UNION ALL SELECT 'region', region, 0 FROM dim_region
    UNION ALL SELECT 'claim_type', claim_type, 0 FROM dim_claim_type
    UNION ALL SELECT 'handler', handler, 0 FROM dim_handler
    UNION ALL SELECT 'channel', channel, 0 FROM dim_channel
    UNION ALL SELECT 'supplier', supplier, 0 FROM dim_supplier
    UNION ALL SELECT 'claim_status', claim_status, status_order FROM dim_status
    UNION ALL SELECT 'severity_band', unnest(['Low', 'Moderate', 'High', 'Large Loss']),
        unnest(range(4))
    UNION ALL SELECT 'risk_band', unnest(['Low', 'Moderate', 'High', 'Critical']), unnest(range(4))
    UNION ALL SELECT DISTINCT 'month', strftime(calendar_date, '%Y-%m'), 0 FROM (${calendar_days})
), used AS (
    UNPIVOT (SELECT *, loss_month AS month FROM (${labelled_claims}))
    ON product, region, claim_type, handler, channel, supplier, claim_status, severity_band,
        risk_band, month
    INTO NAME slicer VALUE label
)
SELECT
    slicer,
    label,
    row_number() OVER (PARTITION BY slicer ORDER BY place, label)::INTEGER AS display_position,
    count(claim_id) AS claims
FROM choices LEFT JOIN used USING (slicer, label)
GROUP BY slicer, label, place
