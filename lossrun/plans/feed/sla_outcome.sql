SELECT
    claim_id,
    [35, 35, 55, 80, 110][complexity_points + 1] AS sla_target_days,
    CASE
        WHEN folded_claim_status IN ('settled', 'closed')
            THEN coalesce(cut.settlement_date - cut.report_date, 0)
        WHEN folded_claim_status = 'rejected' THEN 0
        ELSE DATE '2026-08-31' - cut.report_date
    END::INTEGER AS observed_days,
    if(observed_days <= sla_target_days, 1, 0) AS sla_met_flag
FROM (${latest_messages})
JOIN (${severity_and_complexity}) USING (claim_id)
JOIN (${lifecycle_as_of}) AS cut USING (claim_id)
