-- The rows of the extracts behind the fact.
SELECT (SELECT count(*) FROM fact_claims) + count(*)
    FROM quality_issues WHERE issue_type = 'Duplicate Row'
