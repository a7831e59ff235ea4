SELECT
    loss_year,
    claim_type,
    row_number() OVER steps::INTEGER AS step,
    total_incurred,
    (sum(total_incurred) OVER steps - total_incurred)::DECIMAL(28, 2) AS start_value,
    (sum(total_incurred) OVER steps)::DECIMAL(28, 2) AS end_value,
    total_incurred / nullif(sum(total_incurred) OVER (PARTITION BY loss_year), 0) AS share_of_year
FROM (
    SELECT
        year(loss_date)::INTEGER AS loss_year, claim_type,
        coalesce(sum(total_incurred), 0)::DECIMAL(28, 2) AS total_incurred
    FROM (${captioned_claims})
    GROUP BY ALL
)
WINDOW steps AS (PARTITION BY loss_year ORDER BY total_incurred DESC, claim_type)
