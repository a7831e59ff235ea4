WITH scored AS (
    SELECT ingestion_batch, fraud_referral_flag, greatest(0, least(9,
        floor(fraud_risk_score / 10))) AS bin
    FROM fact_claims
    WHERE fraud_risk_score IS NOT NULL AND ingestion_batch IS NOT NULL
), bins AS (
    SELECT
        batch,
        count(*) FILTER (ingestion_batch = batch) AS claims,
        count(*) FILTER (ingestion_batch < batch) AS baseline_claims,
        count(*) FILTER (ingestion_batch = batch AND fraud_referral_flag = 1) / claims
            AS referral_rate,
        count(*) FILTER (ingestion_batch < batch AND fraud_referral_flag = 1)
            / nullif(baseline_claims, 0) AS baseline_referral_rate,
        (count(*) FILTER (ingestion_batch = batch AND bin = number) + 1) / (claims + 10) AS a,
        (count(*) FILTER (ingestion_batch < batch
            AND bin = number) + 1) / (baseline_claims + 10) AS b
    FROM (SELECT DISTINCT ingestion_batch AS batch, unnest(range(10)) AS number FROM scored)
    JOIN scored ON ingestion_batch <= batch
    GROUP BY batch, number
)
SELECT
    batch AS ingestion_batch, claims, baseline_claims, referral_rate, baseline_referral_rate,
    sum((a - b) * ln(a / b)) FILTER (baseline_claims > 0) AS stability_index
FROM bins
GROUP BY ALL
