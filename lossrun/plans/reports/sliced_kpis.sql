WITH scenarios AS (
    SELECT unnest([
        'unfiltered', 'year_2025', 'year_turn', 'agricultural', 'three_regions', 'high_risk',
        'combined', 'future_month'
    ]) AS scenario
), tested AS (
    SELECT
        *,
        loss_month BETWEEN '2024-11' AND '2025-02' AS year_turn,
        product = 'Agricultural' AS agricultural,
        region IN ('Aldermark', 'Fennmoor', 'Sörvane') AS three_regions,
        risk_key IN (3, 4) AS high_risk
    FROM (${labelled_claims})
)
SELECT
    scenario,
    count(claim_id) AS claims,
    count(*) FILTER (is_open) AS open_claims,
    sum(total_incurred)::DECIMAL(28, 2) AS total_incurred,
    avg(claim_amount) AS average_severity,
    count(*) FILTER (sla_met_flag = 1) / nullif(claims, 0) AS sla_compliance
FROM scenarios LEFT JOIN tested ON CASE scenario
    WHEN 'unfiltered' THEN true
    WHEN 'year_2025' THEN year(loss_date) = 2025
    WHEN 'year_turn' THEN year_turn
    WHEN 'agricultural' THEN agricultural
    WHEN 'three_regions' THEN three_regions
    WHEN 'high_risk' THEN high_risk
    WHEN 'combined' THEN year_turn AND agricultural AND three_regions AND high_risk
    WHEN 'future_month' THEN loss_month = '2027-01'
END
GROUP BY scenario
