WITH figures AS (
    SELECT breakdown, category, ${handler_figures}
    FROM (${claims_by_breakdown})
    WHERE breakdown IN ('total', 'handler')
    GROUP BY breakdown, category
)
SELECT own.* EXCLUDE (claims), ${handler_indices}
FROM figures AS own JOIN figures AS peers ON peers.breakdown = 'total'
