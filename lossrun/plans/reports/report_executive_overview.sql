SELECT breakdown, category, ${executive_cards}
FROM (${claims_by_breakdown})
WHERE breakdown IN ('total', 'month', 'product', 'region', 'claim_status')
GROUP BY breakdown, category
