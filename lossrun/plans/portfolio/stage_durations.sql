SELECT
    claim_complexity,
    stage,
    count(*) AS claims,
    count(*) FILTER (duration < 0) AS misordered_claims,
    avg(duration) AS average_days,
    quantile_cont(duration::DOUBLE, 0.5) AS median_days,
    quantile_cont(duration::DOUBLE, 0.9) AS p90_days
FROM (
    UNPIVOT (
        SELECT
            coalesce(claim_complexity, '(Blank)') AS claim_complexity,
            report_date - loss_date AS reporting,
            assignment_date - report_date AS assignment,
            assessment_date - assignment_date AS assessment,
            decision_date - assessment_date AS decision,
            settlement_date - report_date AS settlement
        FROM fact_claims
    ) ON COLUMNS(* EXCLUDE (claim_complexity)) INTO NAME stage VALUE duration
)
GROUP BY ALL
