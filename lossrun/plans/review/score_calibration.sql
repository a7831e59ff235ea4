-- The monotone fit at a score is the greatest, over runs of scores starting at or below it, of the
-- least pooled rate of such a run that ends at or above it.
WITH scores AS (
    SELECT fraud_risk_score, count(*) AS claims, sum(synthetic_fraud_target_flag)::BIGINT AS targets
    FROM fact_claims
    WHERE fraud_risk_score IS NOT NULL AND synthetic_fraud_target_flag IN (0, 1)
    GROUP BY ALL
), runs AS (
    SELECT
        first.fraud_risk_score AS run_start, last.*,
        sum(last.targets) OVER run / sum(last.claims) OVER run AS pooled
    FROM scores AS first JOIN scores AS last ON first.fraud_risk_score <= last.fraud_risk_score
    WINDOW run AS (PARTITION BY first.fraud_risk_score ORDER BY last.fraud_risk_score)
)
SELECT fraud_risk_score, claims, targets, max(lowest) AS calibrated_rate
FROM (
    SELECT *, min(pooled) OVER (PARTITION BY run_start ORDER BY fraud_risk_score DESC) AS lowest
    FROM runs
)
GROUP BY ALL
