SELECT
    coalesce(loss_month, 'All') AS loss_month,
    coalesce(product, 'All') AS product,
    coalesce(region, 'All') AS region,
    coalesce(risk_band, 'All') AS risk_band,
    ${executive_cards}
FROM (${captioned_claims})
GROUP BY CUBE (loss_month, product, region, risk_band)
HAVING count(*) > 0
