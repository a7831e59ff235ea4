SELECT
    claim_id, loss_date, claim_amount, total_incurred, product, region, operating_zone,
    claim_type, cause_group, handler, team, channel, channel_group, supplier, supplier_type,
    claim_status, stage_group, open_status_flag, severity_band, risk_band,
    (SELECT count(*) FROM quality_issues WHERE quality_issues.claim_id = claims.claim_id) AS issues
FROM (${labelled_claims}) AS claims
