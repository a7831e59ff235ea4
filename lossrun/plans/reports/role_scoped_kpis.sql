WITH claims AS (${captioned_claims}), events AS (
    SELECT region, true AS is_claim, total_incurred, NULL AS issue_of FROM claims
    UNION ALL
    SELECT coalesce(region, '(Blank)'), false, NULL, claim_id
    FROM quality_issues LEFT JOIN claims USING (claim_id)
), figures AS (
    SELECT
        role_name,
        if(grouping(region) = 1, 'All', region) AS region,
        count(*) FILTER (is_claim) AS claims,
        sum(total_incurred)::DECIMAL(28, 2) AS total_incurred,
        count(issue_of) AS issues,
        count(DISTINCT issue_of) AS invalid_claims,
        (${raw_row_count}) AS raw_rows
    FROM (VALUES ('Executive'), ('Regional Manager')) AS roles (role_name)
    LEFT JOIN events ON role_name = 'Executive'
        OR region IN ('Aldermark', 'Westhollow Coast', 'KirraVale-Tessock')
    GROUP BY role_name, ROLLUP (region)
)
SELECT *, 1 - issues / nullif(raw_rows, 0) AS data_quality_score
    FROM figures WHERE region IS NOT NULL
