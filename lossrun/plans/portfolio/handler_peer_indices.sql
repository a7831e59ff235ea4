WITH figures AS (
    SELECT region, handler, ${handler_figures}
    FROM (${captioned_claims})
    GROUP BY region, ROLLUP (handler)
)
SELECT region, own.handler, own.claims, ${handler_indices}
FROM figures AS own JOIN figures AS peers USING (region)
WHERE own.handler IS NOT NULL AND peers.handler IS NULL
