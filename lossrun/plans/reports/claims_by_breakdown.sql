-- Each claim once for each breakdown of any report page, with its category there.
SELECT *, unnest([
    {breakdown: 'total', category: 'All', series: 'All'},
    {breakdown: 'month', category: loss_month, series: 'All'},
    {breakdown: 'product', category: product, series: 'All'},
    {breakdown: 'region', category: region, series: 'All'},
    {breakdown: 'claim_type', category: claim_type, series: 'All'},
    {breakdown: 'handler', category: handler, series: 'All'},
    {breakdown: 'channel', category: channel, series: 'All'},
    {breakdown: 'claim_status', category: claim_status, series: 'All'},
    {breakdown: 'stage_group', category: stage_group, series: 'All'},
    {breakdown: 'claim_complexity', category: claim_complexity, series: 'All'},
    {breakdown: 'severity_band', category: severity_band, series: 'All'},
    {breakdown: 'risk_band', category: risk_band, series: 'All'},
    {
        breakdown: 'reporting_delay_days',
        category: coalesce(reporting_delay_days::VARCHAR, '(Blank)'),
        series: 'All'
    },
    {breakdown: 'product_claim_type', category: product, series: claim_type}
], recursive := true)
FROM (${captioned_claims})
