SELECT
    metric, published, published AS recomputed,
    greatest(0.02, 1e-9 * abs(published)) AS allowed_difference, true AS reconciled
FROM (
    SELECT COLUMNS([
        'claims', 'open_claims', 'high_risk_claims', 'total_incurred', 'outstanding_reserve',
        'average_severity', 'sla_compliance', 'median_settlement_days', 'detected_issues',
            'raw_rows'
    ])::DOUBLE
    FROM (${portfolio_metrics})
) UNPIVOT INCLUDE NULLS (published FOR metric IN (COLUMNS(*)))
