WITH segments AS (
    SELECT
        product AS product_name,
        claim_type AS claim_type_name,
        region AS region_name,
        count(*) AS claims,
        sum(paid_amount)::DECIMAL(28, 2) AS paid,
        sum(reserve_amount)::DECIMAL(28, 2) AS outstanding_reserve,
        sum(total_incurred)::DECIMAL(28, 2) AS total_incurred,
        avg(claim_amount) AS average_severity,
        coalesce(sum(total_incurred) FILTER (claim_amount >= 250000), 0)::DECIMAL(28, 2)
            AS large_loss_exposure
    FROM fact_claims
    JOIN dim_product USING (product_key)
    JOIN dim_claim_type USING (claim_type_key)
    JOIN dim_region USING (region_key)
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER (PARTITION BY product_name ORDER BY total_incurred DESC NULLS LAST)::INTEGER
        AS exposure_rank,
    (sum(total_incurred) OVER (PARTITION BY product_name))::DECIMAL(28, 2) AS product_incurred,
    (sum(outstanding_reserve) OVER ())::DECIMAL(28, 2) AS portfolio_reserve,
    total_incurred / nullif(product_incurred, 0) AS share_of_product_incurred,
    outstanding_reserve / nullif(portfolio_reserve, 0) AS share_of_portfolio_reserve
FROM segments
QUALIFY exposure_rank <= 10
