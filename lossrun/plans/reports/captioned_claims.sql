-- The labelled fact, with the blank caption for each null or unknown category.
SELECT * REPLACE (
    coalesce(product, '(Blank)') AS product,
    coalesce(region, '(Blank)') AS region,
    coalesce(operating_zone, '(Blank)') AS operating_zone,
    coalesce(claim_type, '(Blank)') AS claim_type,
    coalesce(handler, '(Blank)') AS handler,
    coalesce(team, '(Blank)') AS team,
    coalesce(channel, '(Blank)') AS channel,
    coalesce(claim_status, '(Blank)') AS claim_status,
    coalesce(stage_group, '(Blank)') AS stage_group,
    coalesce(claim_complexity, '(Blank)') AS claim_complexity,
    coalesce(severity_band, '(Blank)') AS severity_band,
    coalesce(risk_band, '(Blank)') AS risk_band
)
FROM (${labelled_claims})
