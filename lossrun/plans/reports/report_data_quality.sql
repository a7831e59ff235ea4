WITH categories AS (
    SELECT claim_id, issue_type, unnest([
        {breakdown: 'total', category: 'All'},
        {breakdown: 'issue_type', category: issue_type},
        {breakdown: 'severity', category: severity},
        {breakdown: 'resolution', category: resolution},
        {breakdown: 'ingestion_batch', category: ingestion_batch},
        {breakdown: 'stage_group', category: stage_group},
        {breakdown: 'region', category: region}
    ], recursive := true)
    FROM quality_issues LEFT JOIN (${labelled_claims}) USING (claim_id)
), counts AS (
    SELECT
        breakdown,
        coalesce(category, '(Blank)') AS category,
        count(*) AS issues,
        count(DISTINCT claim_id) AS invalid_claims,
        (${raw_row_count}) AS raw_rows,
        count(*) FILTER (issue_type = 'Duplicate Row') AS duplicates,
        count(*) FILTER (issue_type = 'Missing Region') AS regions,
        count(*) FILTER (issue_type IN ('Missing Claim Amount', 'Negative Claim Amount'))
            AS amounts,
        count(*) FILTER (issue_type IN ('Incorrect Date Ordering', 'Future Settlement Date'))
            AS dates,
        count(*) FILTER (issue_type IN ('Missing Region', 'Missing Claim Amount', 'Blank Channel'))
            AS gaps
    FROM categories
    GROUP BY 1, 2
)
SELECT
    own.breakdown, own.category, own.issues, own.invalid_claims, own.raw_rows,
    1 - own.issues / nullif(own.raw_rows, 0) AS data_quality_score,
    typed.duplicates / nullif(own.raw_rows, 0) AS duplicate_rate,
    typed.regions / nullif(own.raw_rows, 0) AS missing_region_rate,
    typed.amounts AS invalid_amounts,
    typed.dates AS invalid_dates,
    1 - typed.gaps / nullif(3 * own.raw_rows, 0) AS completeness
FROM counts AS own
JOIN counts AS typed ON (typed.breakdown, typed.category)
    = if(own.breakdown = 'issue_type', ('total', 'All'), (own.breakdown, own.category))
