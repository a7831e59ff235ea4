WITH fact_claims AS MATERIALIZED (${clean_fact_build}),
verified AS MATERIALIZED (${extract_validation}),
quality_issues AS (FROM verified WHERE confirmed),
counts (check_name, observed) AS (
    SELECT 'missed_defects', count(*)::DOUBLE FROM verified WHERE NOT confirmed
    UNION ALL SELECT 'missing_targets', count(*)
        FROM (${correction_merge}) JOIN claim_corrections USING (correction_id)
        WHERE issue_type <> 'Duplicate Row' AND outcome NOT IN ('applied', 'superseded')
    UNION ALL SELECT 'held_back_claims', count(*)
        FROM (${screened_claims}) WHERE is_first AND NOT passes
), judged AS MATERIALIZED (
    SELECT *, if(observed = 0, 'PASS', 'FAIL') AS status FROM counts
    UNION ALL FROM (${release_check_verdicts})
)
SELECT *, bool_and(status = 'PASS') OVER () AS released
FROM (
    FROM judged
    UNION ALL SELECT 'whole_run', count(*), if(count(*) = 0, 'PASS', 'FAIL')
        FROM judged WHERE status = 'FAIL'
)
