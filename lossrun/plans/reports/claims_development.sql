WITH members AS (
    SELECT
        unnest([coalesce(product, '(Blank)'), 'All']) AS cohort,
        date_trunc('month', loss_date)::DATE AS first_day,
        report_date, settlement_date, claim_amount, paid_amount
    FROM fact_claims LEFT JOIN dim_product USING (product_key)
), aged AS (
    SELECT
        *,
        last_day(first_day + to_months(age::INTEGER)) AS cutoff_date,
        report_date <= cutoff_date AS reported,
        reported AND settlement_date <= cutoff_date AS settled
    FROM (
        SELECT *, unnest(range(date_diff('month', first_day, DATE '2026-08-31') + 1)) AS age
        FROM members
    )
)
SELECT
    cohort AS product,
    strftime(first_day, '%Y-%m') AS loss_month,
    age::INTEGER AS development_month,
    cutoff_date,
    count(*) FILTER (reported) AS reported_claims,
    coalesce(sum(claim_amount) FILTER (reported), 0)::DECIMAL(28, 2) AS reported_amount,
    count(*) FILTER (settled) AS settled_claims,
    coalesce(sum(paid_amount) FILTER (settled), 0)::DECIMAL(28, 2) AS settled_paid,
    settled_claims / nullif(reported_claims, 0) AS settled_share
FROM aged
GROUP BY cohort, first_day, age, cutoff_date
