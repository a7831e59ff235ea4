WITH labelled AS (
    FROM fact_claims LEFT JOIN dim_region USING (region_key) LEFT JOIN dim_status USING (status_key)
), chosen AS (
    SELECT 'region' AS selection, * FROM labelled WHERE region = 'Aldermark'
    UNION ALL SELECT 'region_status', * FROM labelled
        WHERE region = 'Fennmoor' AND claim_status IN ('Awaiting Documents', 'Awaiting Supplier')
    UNION ALL SELECT 'score', * FROM labelled WHERE fraud_risk_score > 85
)
SELECT
    selection, claim_id, loss_date, region, claim_status, claim_amount, chosen.fraud_risk_score,
    queue_position, selected_for_review, handler_name, open_workload,
    average_severity AS month_average_severity
FROM chosen
LEFT JOIN (FROM (${investigation_queue}) WHERE capacity_pct = 10) USING (claim_id)
LEFT JOIN (${handler_scorecard}) USING (handler_key)
LEFT JOIN (${monthly_performance}) ON loss_year = year(loss_date) AND loss_month = month(loss_date)
